"""Made-up rows for the text operators; the sentences mean nothing."""

import random


def sentence(rng, n, vocabulary=900):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def odd_documents(spark, seed=1):
    """Copies, near copies, shared passages, NULL, empty and very long texts, repeated rows and a clashing column."""
    rng = random.Random(seed)
    base = [sentence(rng, 60) for _ in range(12)]
    shared = sentence(rng, 55)
    rows = list(enumerate(base))
    for i in range(12, 40):
        words = base[i % 12].split()
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
    rows += [(40 + i, f"{sentence(rng, 30)} {shared} {sentence(rng, 30)}") for i in range(4)]
    rows += [(50, None), (51, ""), (52, "one two"), (53, "one two"), (54, "Été à\nla plage\n\nLa fin"), (55, sentence(rng, 30_000, 10**6)), (56, " \t\n"), (3, base[3])]
    return spark.createDataFrame([(i, t, "en", "clash") for i, t in rows], "doc_id long, text string, lang string, n_words string")
