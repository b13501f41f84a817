import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import CONFLICTING_COLUMN_NAMES, DOCUMENT_SCHEMA


@pytest.fixture
def table(frame):
    """Return a DataFrame factory (document schema by default) that adds columns colliding with operator internals."""

    def build(rows, schema=DOCUMENT_SCHEMA):
        df = frame(rows, schema)
        return df.withColumns(
            {
                name: lit("extra")
                for name in CONFLICTING_COLUMN_NAMES
                if name not in df.columns
            }
        )

    return build
