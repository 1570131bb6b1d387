"""Small test corpora. All texts are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "row id block tiebreak bytes words marks size first node ids graded spread rank".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Straße İstanbul ΟΔΟΣ e\u0301 \u00e9 ﬁn µªº \U0001f600\U0001f600 漢字かな",
    "no\u00a0break  \u2003 wide\u3000\u0085 next \x00 null\x1f unit",
    "it's   3.14,  isn't\r\nit?\n\n\n  Yes;\r we'll see ▁ ▁▁x",
    "a<|endoftext|>b  <|startoftext|> <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    " " * 70 + "x" + "\n" * 9,
    "a" * 3000,
    "ab " * 400,
]


def frame(spark, rows, **extra_columns):
    """Create a documents DataFrame from (id, text) pairs."""
    ids, texts = zip(*rows, strict=True) if rows else ([], [])
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def with_conflicting_columns(df):
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    return df.withColumns({**extra_columns, "a.map": F.create_map(F.lit(1), F.lit(2))})


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
    assert all(row["a.map"] == {1: 2} for row in rows)


def generate_prose(rng, num_words):
    """Generate random words mixed with frequent stop words to mimic natural language."""
    stop_words = ["the", "of", "and", "to", "in", "is"]
    syllables = [
        "an",
        "ber",
        "co",
        "du",
        "el",
        "fi",
        "gor",
        "hé",
        "ix",
        "ju",
        "ka",
        "lo",
    ]

    def generate_word():
        rare_word = "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        return rng.choice(stop_words) if rng.random() < 0.4 else rare_word

    return " ".join(generate_word() for _ in range(num_words))


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        replacement = [f"new{rng.randrange(999)}"]
        words[pos : pos + rng.randrange(2)] = replacement * rng.randrange(2)
    return " ".join(words)


def generate_corpus(seed, documents=120):
    """Generate (id, text) rows for deduplication tests.

    Includes shared passages, exact and near duplicates, edge cases, a duplicate row and a null id.
    """
    rng = Random(seed)
    passages = [
        generate_prose(rng, num_words) for num_words in (5, 12, 13, 14, 19, 25, 60)
    ]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    while len(texts) < documents:
        parts = [
            rng.choice([generate_prose(rng, rng.randrange(30)), *passages])
            for _ in range(4)
        ]
        text = rng.choice(" \n\t").join(parts)
        texts += [
            text,
            *(
                apply_random_edits(rng, text, rng.randrange(4))
                for _ in range(rng.randrange(3))
            ),
        ]
    rows = list(zip(rng.sample(range(-50, 10**4), len(texts)), texts, strict=True))
    return [*rows, rows[-1], (None, texts[-2])]
