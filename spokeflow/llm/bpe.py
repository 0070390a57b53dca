"""Encode documents as byte-level BPE token IDs, and decode token IDs back to text.

No shuffle is required. Each task processes its documents in chunks of a few megabytes and encodes
each chunk's distinct words using a trie (``bpe_trie``). The output matches the tokenizers library
without added special tokens, truncation or padding.
"""

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.bpe_trie import Decoder, Encoder, Vocabulary
from spokeflow.llm.columns import with_struct_fields
from spokeflow.llm.texts import iter_chunks

TRIE_BYTES = 4 << 20
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Load a tokenizer file, defaulting to ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``.

    Paths with a URI scheme are read through Spark; others are read locally on the driver. Either
    way the vocabulary is serialized with the job, so executors do not need a copy of the file.
    """
    path = path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER_FILE}"
    if "://" in path:
        return Vocabulary.parse(spark.read.text(path, wholetext=True).first().value)
    with open(path, encoding="utf-8") as file:
        return Vocabulary.parse(file.read())


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize each full text into ``token_ids``, and also add ``decoded`` if ``round_trip`` is set.

    Null text is treated as empty and yields no IDs. Special tokens in the text map to their IDs.
    Rows are encoded independently, so null IDs and duplicate rows pass through, and empty input
    gives empty output. The new columns replace existing columns with the same names.
    """
    output_schema = (
        "token_ids array<int>, decoded string" if round_trip else "token_ids array<int>"
    )

    @F.arrow_udf(output_schema)
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)
        for batch in batches:
            for texts in iter_chunks(batch, TRIE_BYTES):
                columns = {"token_ids": encoder.encode(texts.repaired())}
                if round_trip:
                    columns["decoded"] = decoder.decode(columns["token_ids"])
                yield pa.record_batch(columns).to_struct_array()

    return with_struct_fields(docs, tokenize("text"))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded`` with the text of each row's ``token_ids``, including special tokens.

    Null and unknown IDs are skipped, a null list decodes to an empty string, and invalid UTF-8 is
    replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def detokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Decoder(vocabulary).decode, batches)

    return df.withColumn("decoded", detokenize("token_ids"))
