import pytest

#: Made up for the tests: awkward texts that every operator has to take.
ODD_TEXTS = [None, "", " ", "\n\n", "one", "two words", "Ünïcode straße 日本語 \U0001f600", "x" * 5000, "tab\tand\x0bfeed\x0c here",
             "a b c d e f g h i j " * 40, "mit license", "same text here", "same text here", "SAME TEXT HERE", "<|endoftext|> inside"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Awkward texts with NULLs in every column, a repeated id, a repeated row and columns named like the operators' own."""
    rows = [(i if i != 3 else None, t, "en" if i % 3 else None, "s" if i % 4 else None, i, "x", i) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[5], (5, "another text under the same id", "en", "s", 0, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, digest string, size int")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")


@pytest.fixture(scope="session")
def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")


@pytest.fixture(scope="session")
def texts(documents):
    return {r.doc_id: r.text for r in documents.select("doc_id", "text").collect()}
