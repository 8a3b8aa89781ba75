from __future__ import annotations

import pytest


@pytest.fixture
def scattered(set_conf, nothing_is_small):
    """Force shuffle joins, several tasks and tiny Arrow batches so groups cross partitions and batches."""
    set_conf("spark.sql.shuffle.partitions", 4)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 13)
