"""Small made-up document tables with odd rows, shared by the tests of this folder."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_length int, shard string"

ODD = [None, "", " ", "\n\n", "one", "One TWO", "tab\tand  two blanks\r\n", "x" * 3000, "Ünï cödé 日本語 текст é ́x",
       "it's 12,345.6 a.b <|endoftext|> 'S", "🎉 🎉🎉 end　wide  \x1f odd", "�\x00 nul"]


def documents(spark, texts):
    """A documents table with one row for each text, and with columns that operators could clash with."""
    rows = [(k, t, None if k % 3 else "en", f"src{k % 2}", None if t is None else len(t), k, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n, vocabulary=400):
    """``n`` made-up words in lines."""
    r = random.Random(seed)
    words = ["".join(r.choice("abdegilnorst") for _ in range(r.randint(1, 9))) for _ in range(vocabulary)]
    return "".join(r.choice(words) + r.choice([" ", " ", " ", ", ", ".\n", ". "]) for _ in range(n))


def texts():
    return [*ODD, *(prose(k, 30 * k + 5) for k in range(12)), prose(3, 95), prose(99, 9000)]
