"""Fixtures for the sf0.01 dataset used by the corpus query tests."""

import os

import pandas as pd
import pytest


@pytest.fixture(scope="session")
def given_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def given(given_folder):
    """Return the documents left-joined with their labels, indexed by ``doc_id``."""
    documents, labels = (
        pd.read_parquet(f"{given_folder}/{name}.parquet").set_index("doc_id")
        for name in ("documents", "labels")
    )
    return documents.join(labels)
