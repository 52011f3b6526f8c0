import pytest
from pyspark.sql import DataFrame

from tests.llm.support import edge_case_rows, create_documents_df, with_clashing_columns


@pytest.fixture(scope="session")
def awkward(spark) -> DataFrame:
    return with_clashing_columns(create_documents_df(spark, edge_case_rows()))


@pytest.fixture(scope="session")
def no_documents(spark, tmp_path_factory) -> DataFrame:
    """Return an empty DataFrame, backed by Parquet so the optimizer cannot detect that it is empty."""
    folder = str(tmp_path_factory.mktemp("no_documents") / "documents")
    create_documents_df(spark, []).write.parquet(folder)
    return spark.read.parquet(folder)
