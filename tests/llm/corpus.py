"""Small synthetic test corpora and pure-Python reference implementations of logic shared by the operators."""

import random
import re
import zlib
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickwise.sources.tables import create_small_df

SCHEMA = "doc_id long, text string, lang string, source string"

# The operators' output and intermediate column names, plus some names that need quoting.
COLLIDING_COLUMN_NAMES = """
    _working identity salt hash count size SCORE kept copies target row others place n_lines spans fingerprint root
    label rank draw found is_training token_ids block start a.b c`d
""".split()

_SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni mu ra".split(),
    "ol": "ol or on el er en bol dor fen gel".split(),
    "ži": "ži ša če vý zá př st ův mě ří".split(),
}
LANGUAGES = tuple(_SYLLABLES)


def generate_text(rng: random.Random, n_words: int, lang: str = "ka") -> str:
    """Generate random text in a synthetic language, with sentence and line breaks."""
    parts = []
    for _ in range(n_words):
        word = "".join(
            rng.choices(_SYLLABLES[lang], k=rng.choices([1, 2, 3, 4], [3, 1, 3, 3])[0])
        )
        parts.append(word + rng.choices([" ", ". ", ".\n"], [27, 2, 1])[0])
    return "".join(parts).rstrip(". \n") + "."


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in every column, empty and very long texts, unusual characters, duplicate ids and rows."""
    rng = random.Random(3)
    shared_text = "\n".join(generate_text(rng, 6) for _ in range(5))
    texts = [
        *(
            None,
            "",
            " \t\r\n\v\f",
            "\n\n\n\n",
            "x",
            "12 34 !!",
            "One two three",
            "ONE TWO THREE",
            "one  two three ",
        ),
        *(
            "ÉCOLE İ ß \u212a",
            "école i\u0307 ss k",
            "a\u00a0b\u2003 c\u0085 d\u3000 \n e\x1c f",
        ),
        *("\0 nul\0", "😀 👩\u200d👩\u200d👧 \u0301"),
        *(
            "it's  we'll I'M 'd   <|endoftext|> \n\n  x  ",
            "日本語のテキスト。",
            "a\na\na\na\na",
            "w " * 300,
        ),
        *(
            shared_text,
            f"{generate_text(rng, 9)}\n{shared_text}\n{generate_text(rng, 9)}",
            shared_text.replace("\n", " \r\n\n"),
            shared_text.upper(),
        ),
        *(generate_text(rng, 30_000), "ab" * 5000, "### $$$ <a> |" * 40),
        *(generate_text(rng, rng.randint(1, 150), LANGUAGES[i % 3]) for i in range(45)),
    ]
    rows = [
        (3 * i - 7, text, None, rng.choice(["a", "B", "é", "", None]))
        for i, text in enumerate(texts)
    ]
    rows[-45:] = [
        (*row[:2], LANGUAGES[i % 3], row[3]) for i, row in enumerate(rows[-45:])
    ]
    rows += [
        (None, generate_text(rng, 20), "ka", "a"),
        (None, shared_text, None, None),
        (None, None, None, None),
    ]
    rows += [
        (2**62, rows[30][1], "ži", "a"),
        (rows[31][0], generate_text(rng, 40), "ka", "a"),
        *[rows[32]] * 35,
    ]
    rng.shuffle(rows)
    return rows


def documents(
    spark: SparkSession, rows: list[tuple], clashing: bool = False
) -> DataFrame:
    """Create a 3-partition DataFrame, null-padding rows to ``SCHEMA``. ``clashing`` adds ``COLLIDING_COLUMN_NAMES``."""
    df = create_small_df(
        spark, [(*row, None, None)[:4] for row in rows], SCHEMA
    ).repartition(3)
    return df.select(
        "*", *(lit("mine").alias(name) for name in COLLIDING_COLUMN_NAMES if clashing)
    )


def read_table_rows(data_dir: str, name: str = "documents") -> list[tuple]:
    return [
        tuple(row.values())[:4]
        for row in pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()
    ]


def fold(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def hash_bucket(doc_id: int, n_buckets: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_buckets


def smallest(ids) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
