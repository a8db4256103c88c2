"""Small test corpora and shared helpers. All texts are synthetic."""

import random
import re
import string
import tracemalloc
from collections.abc import Callable, Iterable, Mapping
from functools import cache

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rationcast.llm.tokenizing import read_tokenizer
from rationcast.sources.workspace import create_small_df

# Column names the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "place",
    "score",
    "predicted",
    "hash",
    "bucket",
    "kept",
    "keep_id",
    "size",
    "stratum",
    "copies",
    "target",
    "n_tokens",
    "start",
    "shard",
    "spot",
    "matches",
    "n_words",
    "scope",
    "group",
    "component_id",
    "edits",
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zé".split()


def prose(seed: int, n_words: int = 60) -> str:
    """Generate deterministic text from synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).rstrip()


def document(
    doc_id: int | None,
    text: str | None,
    source: str | None = "web",
    lang: str | None = "en",
) -> dict:
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


def edge_case_documents() -> list[dict]:
    """Return rows covering nulls in each column, empty, blank and very long texts, ties, and duplicate IDs and rows."""
    return [
        document(3, prose(3)),
        document(3, prose(3)),
        document(3, prose(4)),
        document(-5, prose(3).replace(" ", " \t")),
        document(None, prose(5), source=None),
        document(None, prose(6), lang=None),
        document(9, prose(6)),
        document(10, None, source=None, lang=None),
        document(11, ""),
        document(12, " \n\t\r\v\f", source="blank"),
        document(13, "One", source="Web"),
        document(14, "oNE", source="Web"),
        document(15, "É\u00a0é 字\U0001f600 a\0b\u2003\n\n<|endoftext|>'s  \n\n"),
        document(16, "é\u00a0é 字\U0001f600 a\0b\u2003\n\n<|endoftext|>'s  \n\n"),
        document(2**62, prose(7, 30_000), source="books"),
        document(17, "x" * 20_000, source="books"),
    ]


def build_corpus_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a documents DataFrame from `rows` and add all `CONFLICTING_COLUMNS`."""
    df = create_small_df(
        spark, list(rows), "doc_id long, text string, lang string, source string"
    )
    return df.withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def read_generated_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


def token_ids(text: str | None) -> list[int]:
    """Return reference token IDs by encoding the full text with the `tokenizers` library."""
    return _tokenizer().encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_worker(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_executed_plan(df)))


def trace_peak_memory(func: Callable[[], object]) -> tuple:
    """Call `func` and return its result and its peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
