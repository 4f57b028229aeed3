import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, "
          "Block int, line string, fingerprint string, member long, drop_lines string, vector string")
LONG = " ".join(f"word{i % 977}" for i in range(60_000))
TEXTS = [
    None, "", " \n\t ", "one", "two words", "ONE two three four five six", "one two three four five six",
    "naïve café ünïcode — 漢字 かな 🎈🎉   non-breaking wide", "tab\tseparated\x0bvertical\x0cfeed\r\nlines",
    "<|endoftext|> and <s> </s> inside ▁ text ▁▁", "don't   stop    believing 12345 67,89 ...!!! ??", "a" * 5_000,
    LONG, LONG + " and a little more", "x " + LONG[:400], "\0 zero byte", "trailing space ", " leading space"]


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up documents with missing values, repeated rows and ids, and columns named like the jobs' own."""
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else f"site{i}", len(t or ""), i, "x", "y", i, None, "z")
            for i, t in enumerate(TEXTS)]
    rows += [rows[5], rows[12], (None, TEXTS[6], *rows[6][2:]), (7, "another text with the id of an earlier one", *rows[7][2:])]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_rows(df, *columns):
    """Rows in an order of their own, so that two results can be compared."""
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


@pytest.fixture(scope="session")
def rows_of():
    return plain_rows
