"""Small test tables covering the edge cases that the queries must handle.

All names, posts and malformed lines are synthetic.
"""

import json
import math
import random
from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

TOPIC_WORDS = [
    "tax taxes budget spending deficit audit #Budget".split(),
    "school teachers student classes tuition library #School".split(),
    "storm flooding rescue shelter warnings river #Storm".split(),
    "clinic doctors nurse vaccine patients therapy #Care".split(),
]
FILLER_WORDS = "the and very others RT &amp; we're today http://t.example/x1 ##twice mid#tag".split()
STOP_WORDS = ["the", "and", "very", "other", "we", "we're", "a", "of", "i"]
SAVED_TERMS = (
    "tax budget spend deficit school teacher student class storm flood rescu shelter "
    "clinic doctor nurs vaccin today rt unused"
).split()

EDGE_CASE_TEXTS = [
    "",
    "   ",
    "!!!",
    "the and",
    "Καλημέρα 🎉",
    'She said "tax", then\\ left\\',
    "line one\r\nline two\rschool\n",
    "\tVALİ İstanbul 5\N{KELVIN SIGN} café #Café #No_1 ",
    "storm " * 3000 + "ends with tuition",
]
EDGE_CASE_CSV_LINES = [
    "id,text",
    "",
    "  ",
    "7001,",
    '7002,""',
    "7003",
    ",no id",
    "7004.5,fraction",
    "99999999999999999999,too long",
    "2023-06-01T09:30:00Z,a date",
    '"7005","quoted id, tax"',
    "7006,school,extra field",
    '7007,"say ""hi"" to the nurse, twice"',
    '7008,"cut at the storm',
    'and goes on"',
    '7009,"a \\"quote\\" and a \\\\ backslash"',
    "7010,!!!",
    "7011,   ",
    '"7013" ,"closed by a run"" ,tax',
    '7014,"',
    '7015,"dangling \\',
    "-7012,negative budget",
    "7006,one id on two texts",
]
EDGE_CASE_JSON_LINES = [
    "",
    " ",
    "connection reset",
    '{"id": 1, "user_id": 1, "text": "cut',
    '{"id": 1, "user_id": 1, "text": "tax", "name": "Trailing"} garbage',
    '[{"id": 1, "user_id": 1, "text": "in an array", "name": "Array"}]',
    '{"kind": "photo"},{"kind": "photo"}],"user_id": 1}',
    "null",
    "{}",
    '{"notice": {"skipped": 12}, "reach": 8.0, "media": [], "nothing": null, "flag": true}',
    '{"id": 2.5, "user_id": 2.5, "text": "fractional id", "reach": 3, "Text": 5}',
    '{"id": null, "user_id": null, "text": "no author", "name": "No id"}',
    '{"user_id": "2", "text": "", "created_at": null}',
    '{"user_id": 2}',
]

HOT_AUTHOR = 1
HOT_ID = (5 << 42) + 1
HUGE_ID = (1 << 60) + 1


def write_tables(output_dir):
    """Write one Parquet file per table to ``output_dir``."""
    for name, table in build_tables().items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def build_tables():
    rng = random.Random(7)
    posts, post_labels = _generate_posts(rng)
    vectors, vector_labels = _vectors(rng)
    accounts = [
        (1, "Ada"),
        (2, 'Bo "B", Jr.'),
        (2, " Bo "),
        (3, None),
        (4, ""),
        (4, ""),
    ]
    accounts += [(9, "Idle"), (None, "No id"), (HUGE_ID, "Émile")]
    post_lines = [
        json.dumps(
            {
                "id": post_id,
                "created_at": str(created_at),
                "user_id": user_id,
                "text": text,
            }
        )
        for post_id, created_at, user_id, text, _ in posts
    ]
    account_lines = [
        json.dumps({"name": name, "id": account_id}) for account_id, name in accounts
    ]
    corpus_lines = [f"{n << 33},{_generate_text(rng, n % 4)}" for n in range(70)] + [
        "5,copied tax"
    ] * 30
    centroids = [
        (1, 0, 0.5),
        (1, 1, 0.3),
        (1, 16, 0.1),
        (4, 4, 0.4),
        (4, 5, 0.2),
        (4, 16, 0.1),
    ]
    centroids += [(7, 8, 0.6), (7, 9, 0.001), (7, 12, 0.2), (7, 0, -0.1), (9, 18, 1.0)]
    embeddings = [[rng.gauss(n % 3 - 1, 1) for _ in range(4)] for n in range(40)]
    embeddings += [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan],
        [math.inf],
        [0, -2, 0],
        [3.0],
    ]
    documents = [
        " ".join(_generate_text(rng, n % 4) for _ in range(20)) for n in range(20)
    ]

    long_type = pa.int64()
    timestamp_type = pa.timestamp("us")
    string_type = pa.string()
    return {
        "posts": _table(
            posts,
            post_id=long_type,
            created_at=timestamp_type,
            user_id=long_type,
            text=string_type,
            collected_at=timestamp_type,
        ),
        "accounts": _table(accounts, id=long_type, name=string_type),
        "post_labels": _table(post_labels, cluster_id=long_type, doc_id=long_type),
        "post_lines": _build_lines_table(post_lines + EDGE_CASE_JSON_LINES),
        "account_lines": _build_lines_table(account_lines + EDGE_CASE_JSON_LINES),
        "corpus_lines": _build_lines_table(corpus_lines + EDGE_CASE_CSV_LINES),
        "feature_vectors": _table(
            vectors,
            doc_id=long_type,
            width=pa.int32(),
            indices=pa.list_(pa.int32()),
            weights=pa.list_(pa.float64()),
        ),
        "vector_labels": _table(
            vector_labels, k=pa.int32(), cluster_id=long_type, doc_id=long_type
        ),
        "saved_vocabulary": _table(
            enumerate(SAVED_TERMS), term_index=long_type, term=string_type
        ),
        "saved_centroids": _table(
            centroids, cluster_id=long_type, term_index=long_type, weight=pa.float64()
        ),
        "stop_words": _table(zip(STOP_WORDS), word=string_type),
        "documents": _table(
            enumerate(documents + EDGE_CASE_TEXTS + [None]),
            doc_id=long_type,
            text=string_type,
        ),
        "embeddings": _table(
            enumerate(embeddings), vec_id=long_type, embedding=pa.list_(pa.float32())
        ),
    }


def _generate_text(rng, topic_index):
    words = rng.choices(TOPIC_WORDS[topic_index], k=rng.randint(2, 6)) + rng.sample(
        FILLER_WORDS, 2
    )
    words += rng.choices(rng.choice(TOPIC_WORDS), k=rng.randint(0, 2))
    return " ".join(rng.sample(words, len(words)))


def _generate_posts(rng):
    """Generate posts and labels for all months but March, with skewed user and post IDs, duplicates and edits."""
    posts, labels = [], []
    texts = [_generate_text(rng, n % 4) for n in range(110)] + EDGE_CASE_TEXTS + [None]
    for n, text in enumerate(texts):
        created_at = datetime(
            2023, rng.choice([1, 2, *range(4, 13)]), rng.randint(1, 2), 23, 59
        )
        user_id = rng.choice(
            [HOT_AUTHOR] * 6 + [None, HUGE_ID, *range(2, 9), *range(10, 14)]
        )
        collected_at = created_at + timedelta(days=rng.choice([0, 0, 40]))
        posts.append(
            (n << 39, None if n % 25 == 3 else created_at, user_id, text, collected_at)
        )
        if n % 10 != 9:
            labels.append(([0, 2, 3, 8][n % 4], n << 39))
    posts += posts[:3]
    posts += [
        (*post[:3], "edited river", post[4] + timedelta(days=100))
        for post in posts[3:6]
    ]
    timestamp = datetime(2023, 6, 1)
    posts += [
        (HOT_ID, timestamp, HOT_AUTHOR, "Copied: tax audit #Budget", timestamp)
    ] * 40
    posts += [
        (HOT_ID, timestamp, HOT_AUTHOR, _generate_text(rng, 0), timestamp)
        for _ in range(10)
    ]
    posts += [(1, timestamp, 2, "!!!", timestamp)]
    labels += (
        [(0, HOT_ID)] * 5
        + labels[:2]
        + [(3, 0), (None, 0), (2, None), (2, 12345), (13, 1)]
    )
    return posts, labels


def _vectors(rng):
    """Generate unit vectors and three runs of labels, with empty vectors, duplicates and a conflicting ID."""
    vectors, labels = [], []
    for n in range(90):
        counts = Counter(rng.choices(range(n % 4 * 4, n % 4 * 4 + 4), k=5))
        counts.update(rng.choices(range(18), k=2))
        indices = [] if n % 20 == 7 else sorted(counts)
        norm = math.hypot(*counts.values())
        vectors.append(
            (n << 33, 30, indices, [counts[index] / norm for index in indices])
        )
        labels += [
            (2, n % 2 * 3, n << 33),
            (4, n % 4, n << 33),
            (8, rng.randrange(6), n << 33),
        ]
    vectors += [vectors[1]] * 25
    vectors += [(2 << 33, 30, [29], [1.0]), (77, 30, [], []), (78, 30, [3], [1.0])]
    labels = (
        labels[:-6]
        + [labels[3]] * 3
        + [(4, 3, 0), (4, None, 0), (4, 1, None), (8, 1, 999)]
    )
    return vectors, labels + [
        (8, 7, 77),
        (8, 9, 78),
        (16, 0, 0),
        (16, 0, 3 << 33),
        (32, 0, 999),
    ]


def _build_lines_table(lines):
    rows = [
        (line_id, f"part-{line_id % 2}", line) for line_id, line in enumerate(lines)
    ]
    return _table(rows, line_id=pa.int64(), file_name=pa.string(), line=pa.string())


def _table(rows, **columns):
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
