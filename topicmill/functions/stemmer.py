"""The classic English (Porter2) stemmer for individual lower-case words.

See M. Porter, "Snowball: A Language for Stemming Algorithms", 2001. Digits and underscores count
as consonants. A ``y`` that acts as a consonant is marked as ``Y`` during stemming.
"""

import re

# Exceptions: words with a fixed stem, and words not stemmed further after plural removal.
IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
INVARIANT_WORDS = {"sky", "news", "howe", "atlas", "cosmos", "bias", "andes"}
UNINFLECTED_WORDS = {
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
}

# Suffix replacements for steps 2, 3 and 4 of the algorithm.
STEP_2 = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
STEP_3 = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)

# Suffixes that are only replaced after one of these letters.
REQUIRED_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}
DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")

_VOWEL = re.compile("[aeiouy]")
_CONSONANT_Y = re.compile("(^|[aeiouy])y")
_REGIONS = re.compile(
    "(gener|commun|arsen|.*?[aeiouy][^aeiouy]|.*)(.*?[aeiouy][^aeiouy]|.*)"
)
_SHORT_SYLLABLE = re.compile("[^aeiouy][aeiouy][^aeiouywxY]|[aeiouy][^aeiouy]")
_TENSE_SUFFIXES = ("eedly", "ingly", "edly", "eed", "ing", "ed")
_DERIVATION_RULES = [
    (rules, tuple(sorted(rules, key=len, reverse=True)))
    for rules in (STEP_2, STEP_3, STEP_4)
]
_SUFFIX_ENDS = {
    suffix[-2:] for suffix in (*_TENSE_SUFFIXES, *STEP_2, *STEP_3, *STEP_4, "ll")
}


def stem(word: str) -> str:
    """Return the stem of a lower-case word without apostrophes."""
    if len(word) <= 2 or word in INVARIANT_WORDS:
        return word
    if word[-1] not in "esy" and word[-2:] not in _SUFFIX_ENDS:
        return word
    if word in IRREGULAR_STEMS:
        return IRREGULAR_STEMS[word]
    if "y" in word:
        word = _CONSONANT_Y.sub(r"\1Y", word)
    r1, r2 = _REGIONS.match(word).span(2)

    word = _strip_plural_suffix(word)
    if word in UNINFLECTED_WORDS:
        return word
    word = _strip_tense_suffix(word, r1)
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in "aeiouy":
        word = word[:-1] + "i"
    word = _strip_derivational_suffixes(word, r1, r2)
    return _strip_final_letter(word, r1, r2).replace("Y", "y")


def _strip_plural_suffix(word: str) -> str:
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith(("ied", "ies")):
        return word[:-2] if len(word) > 4 else word[:-1]
    if (
        word[-1] == "s"
        and word[-2] not in "us"
        and _VOWEL.search(word, 0, len(word) - 2)
    ):
        return word[:-1]
    return word


def _strip_tense_suffix(word: str, r1: int) -> str:
    if not word.endswith(_TENSE_SUFFIXES):
        return word
    suffix = next(filter(word.endswith, _TENSE_SUFFIXES))
    base = word.removesuffix(suffix)
    if suffix.startswith("eed"):
        return base + "ee" if len(base) >= r1 else word
    if not _VOWEL.search(base):
        return word
    if base.endswith(DOUBLES):
        return base[:-1]
    if base.endswith(("at", "bl", "iz")) or (
        len(base) == r1 and _ends_with_short_syllable(base)
    ):
        return base + "e"
    return base


def _strip_derivational_suffixes(word: str, r1: int, r2: int) -> str:
    for rules, suffixes_longest_first in _DERIVATION_RULES:
        if word.endswith(suffixes_longest_first):
            suffix = next(filter(word.endswith, suffixes_longest_first))
            base = word.removesuffix(suffix)
            region_start = r2 if rules is STEP_4 or suffix == "ative" else r1
            if len(base) >= region_start and (
                suffix not in REQUIRED_PRECEDING_LETTERS
                or base[-1] in REQUIRED_PRECEDING_LETTERS[suffix]
            ):
                word = base + rules[suffix]
    return word


def _strip_final_letter(word: str, r1: int, r2: int) -> str:
    base = word[:-1]
    if word.endswith("e") and (
        len(base) >= r2 or (len(base) >= r1 and not _ends_with_short_syllable(base))
    ):
        return base
    if word.endswith("ll") and len(base) >= r2:
        return base
    return word


def _ends_with_short_syllable(word: str) -> bool:
    return _SHORT_SYLLABLE.fullmatch(word[-3:]) is not None
