import os
from pathlib import Path

import pytest

from ledger_audit.operators import joins


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder with the tokenizer files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def as_if_large(configure, monkeypatch) -> None:
    """Force large-corpus query plans by disabling broadcast joins and lowering the hot-key salting threshold."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
