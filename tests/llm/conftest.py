import pytest

LETTERS = "abcdefghijklmnopqrstuvwxyz"
SCHEMA = "doc_id long, text string, lang string, n long, node long, digest string"


def prose(seed: int, words: int) -> str:
    """Invented words, different for each seed."""
    return " ".join("".join(LETTERS[(seed * 31 + i * 7 + k * (i + 3)) % 26] for k in range(3 + (seed + i) % 5)) for i in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up texts: null and empty ones, copies, near copies, shared lines, one without spaces, a repeated row and a null id."""
    long = prose(1, 60)
    near = " ".join([*long.split()[:-1], "other"])
    texts = {
        1: long, 2: long, 3: near, 4: None, 5: "", 6: "  \n\t ", 7: "one two", 8: "One TWO", 9: "x" * 5000, 10: prose(2, 80),
        11: "shared line of five words\n" + prose(3, 30), 12: "shared line of five words\n" + prose(4, 30) + "\n\n", 13: "é 中文 ﬁ ​ ▁ <s>",
    }
    rows = [(i, t, "en" if i % 2 else "fr", 7, 7, "extra") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[9], (None, "no id here", None, 7, 7, "extra")], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
