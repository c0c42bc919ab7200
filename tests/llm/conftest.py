import pytest

from flowwarden.llm import batches, components, joins, near_duplicates, sharding
from flowwarden.llm.tokenizing import resolve_tokenizer_path
from flowwarden.operators import ordering


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower size thresholds so small inputs exercise the slicing, salted join, bucketing and blocking paths."""
    monkeypatch.setattr(batches, "SLICE_BYTES", 2_000)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "LEAST_HOT_ROWS", 4)
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(sharding, "BUCKET_GROUPS", 1)
    monkeypatch.setattr(sharding, "LEAST_GROUPS_PER_SHARD", 16)
    monkeypatch.setattr(ordering, "SLICE_ROWS", 50)


@pytest.fixture
def few_links_per_task(monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 60)


@pytest.fixture(autouse=True)
def own_batch_size(request):
    """Reset the batch size after each test so a value set by an operator does not leak into the next test."""
    yield
    if "spark" in request.fixturenames:
        request.getfixturevalue("spark").conf.unset(batches.BATCH_BYTES_SETTING)


@pytest.fixture(scope="session")
def word_tokenizer():
    return resolve_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_ranks():
    return resolve_tokenizer_path("byte_bpe_50k.tiktoken")
