import os
import random

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (ROOT, os.environ.get("PYTHONPATH")) if p)

SCHEMA = "doc_id bigint, text string, lang string, N_WORDS string, kept string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(("the", "of", "Stone", "river", "über", "x%d" % rng.randrange(400))) for _ in range(n))


@pytest.fixture(scope="session")
def rows():
    """Documents made up for the tests: copies, near copies, shared passages, lines and odd rows.
    Two columns bear names that operators use for their results."""
    rng = random.Random(5)
    base, passage = sentence(rng, 150), sentence(rng, 70)
    lines = "\n".join(sentence(rng, 4) for _ in range(5))
    texts = [base, base, base + " end", base.replace("Stone", "stone"), " ".join(base.split()[3:])]
    texts += [f"{sentence(rng, 30)} {passage} {sentence(rng, 30)}" for _ in range(4)]
    texts += [f"{sentence(rng, 6)}\n{lines}\n\n{sentence(rng, 6)}" for _ in range(3)]
    texts += ["", None, " \n\t ", "one", "One", "one two three", "x " * 300, "word " * 30 + sentence(rng, 3000), "日本 語 🙂 é"]
    out = [(k * 3, t, "en", "old", "old") for k, t in enumerate(texts)]
    return [*out, out[5], (3, "another text under a used id " + base, None, None, None), (None, base, "en", None, None), (None, None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture()
def scratch_folder(spark):
    """A fresh folder for tables that a test writes."""
    from cairn.session import new_run_folder

    return new_run_folder(spark, "llm_tests")
