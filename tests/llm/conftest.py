import random

import pytest

WORDS = ["river", "stone", "Cloud", "paper", "window,", "green", "seven.", "morning", "über", "café", "road", "light",
         "bread", "winter", "music", "garden", "salt", "copper", "letter", "harbour"]


def prose(seed: int, words: int) -> str:
    """Invented text, the same for a seed."""
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="session")
def documents(spark):
    """Invented documents: copies, near copies, shared passages, odd white space, and an extra column."""
    passage = prose(1, 70)
    edited = passage.replace("river", "rivers", 1)
    block = "\n".join(prose(s, 6) for s in (2, 3, 4, 5))
    texts = [
        passage + "\nfirst", "before\n" + edited, "x\n" + passage + "\ny", block + "\nown end", "own start\n" + block,
        prose(6, 200), prose(6, 200), prose(6, 199) + " changed", "", None, " \n\t ", "short text",
        "a" * 5000, prose(7, 9000), "word " * 300, "###  <b>|</b> 'll it's\r\n\x0b ", "<|endoftext|> inside <|endoftext|>",
    ]
    rows = [(i, t, "en", f"host{i % 2}" if i % 5 else None, 1) for i, t in enumerate(texts)]
    rows += [(3, texts[3], "en", "host1", 1), (None, prose(6, 200), None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row int")
