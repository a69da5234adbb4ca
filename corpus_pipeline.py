"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns the next stage's input: documents with their
original columns or, in the final stage, sequence chunks with their token ids. Every stage handles
texts of any length without truncation, accepts nulls in any column and extra columns of any name,
and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from dawnchorus.llm.corpus import read_corpus, materialise_job_result
from dawnchorus.llm.exact_dedup import drop_exact_duplicates
from dawnchorus.llm.jaccard_join import drop_near_duplicates
from dawnchorus.llm.mixing import mix_sources
from dawnchorus.llm.packing import pack_documents
from dawnchorus.llm.quality import drop_low_quality
from dawnchorus.llm.queries import END_ID, MIX_CONFIG, SEQUENCE_LENGTH, TOKENIZER
from dawnchorus.llm.tokens import resolve_tokenizer_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on weak labels from the input.

    Null and blank texts are also dropped. Identical texts get the same prediction, so duplicate
    rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id.

    Null and empty texts compare equal, duplicate rows collapse to one, and null ids rank last.
    """
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates using a Jaccard threshold of 0.8 on five-word shingles.

    The document with the smallest id in each group is kept, and duplicate rows collapse to one.
    Null and blank texts never match another text, so they are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; upsampled copies keep their id.

    A null source is its own group and a null text has zero words. Duplicate rows count separately.
    """
    return mix_sources(docs, **MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and pack its chunks into as few sequences as possible.

    A null or empty text yields only the end token. Duplicate rows are packed once per occurrence.
    """
    return pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER), END_ID, SEQUENCE_LENGTH
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materialising the output of each stage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise_job_result(spark, stage, spark, docs, sf_dir)
    return docs
