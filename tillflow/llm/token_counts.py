"""Count the tokens of documents without building their token ids.

A byte-level tokenizer first splits a text into pre-tokens and then encodes each
alone, so a text has as many tokens as its pre-tokens have together.  A task
counts the tokens of every distinct pre-token once, joins the counts to how
often each document holds the pre-token, and adds them up.  That join happens
inside the task: one row per document and pre-token is larger than the corpus,
so a shuffle of them would cost more than counting a pre-token in several tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import mul

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.llm.token_pieces import as_symbols, parse_tokenizer, read_text, tokenizer_path

# White space as the split pattern sees it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Stretches that no pre-token crosses: a word with the blank before it, or white space.
STRETCH = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
# The split pattern of the byte-level vocabularies.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Distinct pre-tokens whose counts a task remembers at a time.
REMEMBERED = 500_000
TOKEN_LIMIT = 1024


class PieceCounts(dict):
    """Tokens of each pre-token, and of each stretch of them, counted when first met."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model = tokenizer.model
        special = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special)) if special else None

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        parts = [piece] if piece.lstrip(" ").isalpha() else PRE_TOKEN.findall(piece)
        if len(parts) > 1:
            n = sum(self[part] for part in parts)
        else:
            n = len(self.model.tokenize(as_symbols(piece)))
        self[piece] = n
        return n

    def of(self, text: str) -> int:
        """Tokens of a text; a special token written out in it counts as one."""
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(self.plain(part) for part in parts)
        return self.plain(text)

    def plain(self, text: str) -> int:
        held = Counter(STRETCH.findall(text))
        return sum(map(mul, map(self.__getitem__, held), held.values()))


def token_counts(docs: DataFrame, tokenizer_file: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document; a NULL text is empty.

    ``tokenizer_file`` is a byte-level BPE tokenizer of the tokenizers library,
    by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_file or tokenizer_path("byte_bpe_50k.json")
    model = docs.sparkSession.sparkContext.broadcast(read_text(path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = PieceCounts(parse_tokenizer(model.value))
        for batch in batches:
            counts = [known.of(text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
