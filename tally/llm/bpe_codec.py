"""Encode documents with a byte-pair vocabulary and decode them again."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField

from tally.llm import bpe
from tally.llm.textbatch import append_columns


def read_vocabulary(path: str) -> bytes:
    """Contents of a vocabulary file that the Spark driver can open; it travels with each job."""
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each text as little-endian unsigned 32-bit integers.

    Whole texts are encoded. Null and empty texts have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def compute(batch: pa.RecordBatch) -> list:
        return [bpe.load(shared.value).encode(batch.column(text).to_pylist())]

    return append_columns(docs, [StructField(ids, BinaryType())], compute)


def round_trip_digests(docs: DataFrame, vocabulary: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    The first digest covers the decimal ids joined by single spaces, the second the text
    that the ids decode to, in UTF-8; both are lower-case hexadecimal. Null texts count as
    empty. Rows are independent, so repeated documents repeat their result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def compute(batch: pa.RecordBatch) -> list:
        codec = bpe.load(shared.value)
        counts, ids_digests, text_digests = [], [], []
        column = batch.column(text)
        for begin in range(0, len(column), 500):
            for encoded in codec.encode(column.slice(begin, 500).to_pylist()):
                ids = np.frombuffer(encoded, "<u4").tolist()
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(b" ".join(map(codec.digits.__getitem__, ids))).hexdigest())
                text_digests.append(hashlib.sha256(codec.decode(ids)).hexdigest())
        return [pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())]

    return append_columns(docs, [StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()),
                                 StructField("decoded_sha256", StringType())], compute)
