import pytest

SCHEMA = "doc_id long, text string, lang string, source string, row_key long, Slot string, extra map<string, int>"


def documents(spark, rows):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(*r, 1, "s", {"a": 1}) for r in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null and empty values in every column, repeated rows, equal texts, and a very long one. Made up for the tests."""
    plain = "the river runs past the old mill and under the stone bridge into town "
    rows = [
        (1, plain * 3, "en", "a"),
        (1, plain * 3, "en", "a"),
        (2, plain * 3, None, "b"),
        (3, None, "en", "a"),
        (4, "", "en", None),
        (None, "der Fluss fließt unter der alten Brücke in die Stadt und weiter", "de", "a"),
        (5, " \n\t ", None, None),
        (6, "\U0001f600 İ café \x1c <|endoftext|> x  y\n z ", "fr", "c"),
        (7, "".join(f"w{i * i % 9973} " for i in range(60_000)), "en", "a"),
    ]
    return documents(spark, rows)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
