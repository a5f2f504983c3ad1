"""Models and scores learned from the logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def train_test_split(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split examples into training and test sets, holding out rows whose ``ip`` is divisible by five."""
    is_test = col("ip") % 5 == 0
    return examples.where(~is_test), examples.where(is_test)
