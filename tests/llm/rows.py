"""Small corpora made up for the tests, odd rows included."""

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan willow yew Été über naïve".split()


def sentence(rng: random.Random, least: int = 4, most: int = 14) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(rng.randint(least, most))).capitalize() + "."


def corpus(documents: int = 150, seed: int = 7) -> list[tuple]:
    """Rows of (doc_id, text): shared lines and passages, exact and near copies, null, empty, long and repeated rows."""
    rng = random.Random(seed)
    lines = [" ".join(sentence(rng) for _ in range(rng.randint(1, 3))) for _ in range(40)]
    rows = []
    for doc_id in range(documents):
        text = "\n".join(rng.choice(lines) if rng.random() < 0.3 else sentence(rng) for _ in range(rng.randint(1, 12)))
        if doc_id > 20 and rng.random() < 0.3:
            text = rows[rng.randrange(doc_id)][1]
            if rng.random() < 0.5:
                text += " " + rng.choice(WORDS)
        rows.append((doc_id, text))
    odd = [None, "", "", " \n\t\n ", "\n\n", "one", "two words", "***", "Ünï  code 漢字 🙂 é", "a\x00b\x1fc", "x " * 9000]
    rows += [(documents + i, text) for i, text in enumerate(odd)]
    return rows + [rows[3], rows[3], (3, "another text under the same id"), rows[documents]]


def frame(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """The rows with columns beside them whose names operators use for results."""
    extra = [(*row, i, f"extra {i}", None) for i, row in enumerate(rows)]
    schema = "doc_id long, text string, words long, row string, fingerprint string"
    return spark.createDataFrame(extra, schema).repartition(partitions)
