"""Quality rules: repetitive or incompressible documents are rejected by compression bands.

Prose compresses by a factor that lies in a narrow band for its length.
Repeated words, lines and templates compress far better, while encoded or
encrypted bytes hardly compress. The ratio is taken over the whole text and
over fixed chunks of it, so a long document can't hide a repetitive part.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.corpus import documents

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
CHUNK_BYTES = 8192
# Upper end of a length band in UTF-8 bytes, lowest and highest ratio of text to zstandard bytes.
# Random bytes in base64 reach 1.34 at most, clean prose over 2,048 bytes starts at about 1.9.
RATIO_BANDS = ((512, 0.9, 3.0), (2048, 1.15, 3.5), (8192, 1.4, 4.0), (float("inf"), 1.4, 4.5))
# A text is also rejected when more than this share of its bytes lies in chunks outside their
# band. A last chunk of a few bytes hardly compresses, so clean prose has up to 0.01.
MAX_BAD_CHUNKS = 0.1

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, base_failed boolean, kept boolean, "
            "ratio double, bad_chunks double")


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """How many words lie in a window of ``size`` words that the text holds twice or more."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    key, kinds = ids[:n], len(numbers)
    for i in range(1, size):
        if int(key.max()) + 1 > (1 << 62) // kinds:
            key = np.unique(key, return_inverse=True)[1]
        key = key * kinds + ids[i:n + i]
    order = np.argsort(key, kind="stable")
    same = np.diff(key[order]) == 0
    again = np.zeros(n, bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for i in range(size):
        covered[i:n + i] |= again
    return int(covered.sum())


def in_band(n_bytes: int, ratio: float) -> bool:
    low, high = next((low, high) for end, low, high in RATIO_BANDS if n_bytes <= end)
    return low <= ratio <= high


def compression(data: bytes, compress) -> tuple[float, float]:
    """The whole text's ratio, and the share of its bytes in chunks outside their band."""
    ratio = len(data) / len(compress(data))
    if len(data) <= CHUNK_BYTES:
        return ratio, 0.0 if in_band(len(data), ratio) else 1.0
    chunks = [data[i:i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
    bad = sum(len(c) for c in chunks if not in_band(len(c), len(c) / len(compress(c))))
    return ratio, bad / len(data)


def measure_text(text: str | None, compress) -> tuple:
    """All measures of one text. A null or empty text has no words and fails."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
    n, repeats = len(words), repeated_words(words)
    failed = n < 50 or 100 * repeats > 50 * n
    ratio, bad = compression(data, compress) if data else (0.0, 0.0)
    kept = not failed and in_band(len(data), ratio) and bad <= MAX_BAD_CHUNKS
    return (n, len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeats, failed, kept, ratio, bad)


def quality_measures(text: Column) -> Column:
    """A struct of :data:`MEASURES` for each whole text."""
    names = [m.split()[0] for m in MEASURES.split(", ")]

    def measure(texts: pd.Series) -> pd.DataFrame:
        import zstandard
        compress = zstandard.ZstdCompressor(level=3).compress
        return pd.DataFrame([measure_text(t, compress) for t in texts], columns=names)

    return F.pandas_udf(measure, MEASURES).asNondeterministic()(text)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns."""
    return docs.filter(quality_measures(docs["text"])["kept"])


def measure_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words, symbols, repeats and the verdict for every document."""
    measured = documents(spark, base_dir).select("doc_id", quality_measures(F.col("text")).alias("m"))
    return measured.select("doc_id", "m.*")
