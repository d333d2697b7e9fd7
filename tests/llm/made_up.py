"""Small test corpora. All text is synthetic."""

import os
import random
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from tallyfold.sources.tables import get_table_path
from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
_SYLLABLES = "ba be bi bo ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro sa se si so té tü".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "anchor block count digest hash id ids item_id length n_shingles offset quality rank score share start value words "
    "column_0 component_id first_id label no_text row row_hash text_hash vector _lookup_doc_id row.text"
).split()

_COLUMN_TYPES = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}


def generate_text(seed, n_words):
    """Generate deterministic random text that shares no long word n-grams with text from other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(text, *positions):
    """Replace the words of `text` at the given positions with placeholders."""
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def make_edge_case_documents():
    """Return rows covering nulls, empty and blank text, unusual characters, and duplicate texts, rows and IDs."""
    return [
        (-3, generate_text("negative", 60)),
        (0, None),
        (1, ""),
        (2, " \t\r\n\x0b\x0c"),
        (3, "one"),
        (4, "ONE"),
        (
            5,
            "nul\x00byte  no\xa0break \u3000 wide 😀 it's 'twas <|endoftext|> 12 345 \x85 end \n",
        ),
        (6, generate_text("copy", 80)),
        (7, generate_text("copy", 80)),
        (8, generate_text("twice", 70)),
        (8, generate_text("twice", 70)),
        (9, generate_text("first of an id", 50)),
        (9, generate_text("second of an id", 50)),
        (None, generate_text("no id", 40)),
        (10, "again " * 120),
        (2**62, generate_text("copy", 80) + " " + generate_text("tail", 3)),
    ]


def with_conflicting_columns(df):
    """Add extra columns whose names conflict with the operators' internal columns."""
    return df.selectExpr(
        "*",
        *(
            f"'clash' AS `{name}`"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def make_documents_df(spark, rows):
    """Create a multi-partition documents DataFrame with conflicting extra columns."""
    return with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows)
    ).repartition(3)


def write_corpus_table(data_dir, name, rows):
    """Write tuples to a corpus table in Parquet format, adding conflicting extra columns."""
    column_types = _COLUMN_TYPES[name]
    extra_columns = {
        column: "clash"
        for column in CONFLICTING_COLUMN_NAMES
        if column not in column_types
    }
    schema = pa.schema(column_types | dict.fromkeys(extra_columns, "string"))
    records = [
        dict(zip(column_types, row, strict=True)) | extra_columns for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, schema), get_table_path(data_dir, name)
    )


def normalize_rows(rows):
    """Drop rows with a null ID and replace null text with an empty string, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def get_vocabulary_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name):
    return Tokenizer.from_file(get_vocabulary_path(name))


def reference_token_ids(text, name="byte_bpe_50k.json"):
    """Encode `text` directly with the tokenizer and append the end-of-text token ID."""
    return [*_tokenizer(name).encode(text, add_special_tokens=False).ids, 0]
