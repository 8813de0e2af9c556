import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.llm.support import DOCUMENTS_SCHEMA


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a multi-partition DataFrame from tuples."""

    def create_df(rows, schema=DOCUMENTS_SCHEMA):
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        columns = [
            pa.array([row[i] for row in rows], field.type)
            for i, field in enumerate(arrow_schema)
        ]
        return spark.createDataFrame(
            pa.Table.from_arrays(columns, schema=arrow_schema)
        ).coalesce(3)

    return create_df
