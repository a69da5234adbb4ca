"""Fixtures that exercise large-corpus code paths on small inputs."""

import pytest

from dawnchorus.llm import exchange, words


@pytest.fixture
def many_chunks(monkeypatch) -> None:
    """Lower the size limits to force many corpus chunks and a multi-hop n-gram shuffle."""
    monkeypatch.setattr(words, "CHUNK_BYTES", 3_000)
    monkeypatch.setattr(exchange, "BUCKET_BYTES", 10_000)
    monkeypatch.setattr(exchange, "MOST_BLOCKS", 4)
