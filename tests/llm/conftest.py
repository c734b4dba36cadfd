import pytest
from small_corpora import SCHEMA, frame


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, very long, repeated and mixed texts, made up for the tests."""
    long = " ".join(f"w{i % 4001}x{i % 13}" for i in range(30_000))
    return [None, "", " \t\n ", long, "same words here again", "same words here again", "Ünï çødé 漢字 🙂 ﬁ",
            "one", "a b c a b c a b c", "x<|endoftext|>y", "#*$ %&| <>\n#*$ %&| <>\n\n", "MIT License\nthe Apache License"]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with columns named like those that operators add, the first row twice."""
    df = frame(spark, odd_texts)
    df = df.union(df.limit(1))
    return df.selectExpr("*", "'x' as score", "1 as rules", "2 as shard", "3 as key", "4 as component")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
