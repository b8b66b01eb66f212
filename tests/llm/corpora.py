"""Made-up documents for the tests: plain texts, and the odd rows that every job has to survive."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(LETTERS, k=rng.randint(3, 8))) for _ in range(count)]


def odd_rows() -> list[tuple]:
    """Null, empty and blank texts, rows without an id, a repeated row, one word, and one very long text."""
    rng = random.Random(8)
    long_text = " ".join(words(rng, 60_000))
    return [(9001, None, None, None, None), (9002, "", "en", "a", 0), (9003, " \n\t ", "en", "a", 4),
            (None, "a row without an id", None, "b", 19), (None, None, None, None, None),
            (9004, "same row twice", "en", "a", 14), (9004, "same row twice", "en", "a", 14),
            (9005, "one", "en", None, 3), (9006, long_text, "en", "b", len(long_text))]


def frame(spark, texts: dict[int, str | None], odd: bool = True, clash: tuple[str, ...] = ()):
    """``texts`` by id as documents, with the odd rows and extra string columns named ``clash``."""
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in texts.items()] + (odd_rows() if odd else [])
    extra = tuple(f"own {name}" for name in clash)
    return spark.createDataFrame([r + extra for r in rows], SCHEMA + "".join(f", {name} string" for name in clash))


def ids(df) -> list:
    return sorted((r[0] for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))
