import pytest

from vintagelake.llm.dataflow import BROADCAST_LIMIT_SETTING
from vintagelake.session import scoped_settings


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins so that every lookup uses the large-table code path."""
    with scoped_settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
