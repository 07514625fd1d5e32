import random

import pytest


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts with the shapes that break text code: null, empty, blank, long, periodic and copied ones."""
    rng = random.Random(5)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(300)]

    def say(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))
    shared, other = say(60), say(45)
    texts = [None, "", "   \n\t ", "one", "a b", say(19), say(20), shared, shared, f"{say(30)} {shared} {say(30)}", f"{shared} tail",
             f"{say(5)}\n{shared[:250]} {say(9)}", "ab " * 400, "ab " * 300 + "x", "Orre " * 150, "\n".join([other] * 3),
             f"{other} {say(3)} {other}", say(4000), shared.replace("w1 ", "w2 ", 1), shared.upper(), "中文" * 300, "中文" * 250 + "é\U0001F600", f"{say(12)} {other[30:]}"]
    texts += [f"{shared[i * 3:]} {say(i)}" for i in range(12)] + [say(rng.randint(1, 80)) for _ in range(40)]
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]
