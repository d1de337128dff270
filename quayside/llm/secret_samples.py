"""Synthetic labelled samples for the secret scanner, generated from the corpus to be scanned.

Real credentials should not be collected for training, and are not needed: they are random bytes in
a few encodings. Ordinary identifiers do vary by corpus, so they are built from its own words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.corpus import array_literal, bounded_sample, text_or_empty

_EXCERPT_LENGTH = 60

# Common identifier parts, for corpora that contain little source code.
_CODE_WORDS = """
    abstract account add api application array async auth base64 buffer build cache callback check
    class client component config connection context controller count create data database default
    delete error event exception factory field file filter format function get handler helper http
    id index init input instance int32 interface item json key length list load local log manager
    map max message method model module name node number object options output page parse path
    process property query read request resource response result select server service session set
    sha256 size source state status stream string system table test time type update url user utf8
    util v1 v2 value view window with write x86 xml 01 10 2024
""".split()


def _sample_identifier_parts(excerpt_col: str, hash_col: str) -> Column:
    """Return two whole words from the excerpt, with a source code word on each side."""

    def sample_code_word(salt: int) -> Column:
        index = F.pmod(F.xxhash64(hash_col, F.lit(salt)), F.lit(len(_CODE_WORDS))).cast(
            "int"
        )
        return F.array(array_literal(_CODE_WORDS, "string")[index])

    words = F.slice(
        F.regexp_extract_all(F.lower(excerpt_col), F.lit("[a-z]+"), 0), 2, 2
    )
    return F.concat(sample_code_word(1), words, sample_code_word(2))


def _format_identifiers(parts_col: str) -> list[Column]:
    """Join the parts into identifiers using common naming conventions."""
    return [
        *(F.concat_ws(separator, parts_col) for separator in ("", "_", "-", "/")),
        *(F.upper(F.concat_ws(separator, parts_col)) for separator in ("", "_")),
        F.concat_ws("", F.transform(parts_col, lambda part: F.initcap(part))),
    ]


def _keys(hexadecimal: Column, base64: Column) -> list[Column]:
    """Format random bytes as synthetic keys in common encodings."""
    short_hex = F.left(hexadecimal, F.lit(24))
    alphanumeric = F.translate(F.left(base64, F.lit(20)), "+/", "")
    case_variants = (
        to_case(key)
        for key in (alphanumeric, short_hex)
        for to_case in (F.lower, F.upper)
    )
    return [base64, F.translate(base64, "+/", "-_"), *case_variants]


def build_labelled_samples(
    documents: DataFrame, max_documents: int = 5_000
) -> DataFrame:
    """Build rows of ``sample`` and ``is_random`` from at most ``max_documents`` distinct texts.

    Non-random samples are identifiers built from a text's words, and placeholders of one repeated
    character. Random samples encode a digest of the text. Empty input produces no samples.
    """
    hashed = documents.select(
        text_or_empty(), F.xxhash64(text_or_empty()).alias("draw")
    )
    offset = F.pmod(
        "draw", F.greatest(F.length("text") - _EXCERPT_LENGTH, F.lit(1))
    ).cast("int")
    excerpt = F.substr("text", offset + 1, F.lit(_EXCERPT_LENGTH)).alias("excerpt")
    sample_inputs = bounded_sample(
        hashed.select("draw", excerpt), F.col("draw"), max_documents
    ).select(
        _sample_identifier_parts("excerpt", "draw").alias("parts"),
        F.sha2(F.col("draw").cast("string"), 256).alias("digest"),
    )

    base64 = F.base64(F.unhex("digest"))
    placeholder = F.repeat(F.left(base64, F.lit(1)), 12)
    samples_by_label = {
        False: [*_format_identifiers("parts"), placeholder],
        True: _keys(F.col("digest"), base64),
    }
    samples = (
        F.struct(sample.alias("sample"), F.lit(is_random).alias("is_random"))
        for is_random in samples_by_label
        for sample in samples_by_label[is_random]
    )
    return sample_inputs.select(F.inline(F.array(*samples)))
