"""Language identification by compression.

A text compresses best next to text of its own language. For each language a
zstandard raw-content dictionary is put together from a sample of labelled
documents; a new text is compressed with each of them, block by block, and the
language with the smallest total wins. Where the runner-up is almost as small,
the answer is marked as not reliable.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The sample of each language has about so many documents.
SAMPLE_ROWS = 200
#: A dictionary has as many pieces of each document as fit, taken at equal distances.
DICTIONARY_BYTES = 96_000
PIECE_BYTES = 120
BLOCK_BYTES = 8_192
LEVEL = 6
#: Share by which the runner-up must be larger for the answer to be reliable.
MIN_MARGIN = 0.02
UNDETERMINED = "und"

#: `\w` without digits and underscores still has numerals such as ½, ② and Ⅳ.
NO_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
HAS_LETTER = regex.compile(r"\p{L}").search


def letters_of(text: str | None) -> bytes:
    """The lower-cased words, one space apart; digits and symbols say nothing about a language."""
    words = NO_LETTERS.sub(" ", (text or "").lower()).strip()
    return words.encode() if HAS_LETTER(words) else b""


def pieces_of(data: bytes, size: int) -> bytes:
    """At most `size` bytes of a text, in pieces from all its parts."""
    if len(data) <= size:
        return data
    count = max(1, size // PIECE_BYTES)
    step = len(data) / count
    return b"".join(data[int(i * step) :][: min(PIECE_BYTES, size)] for i in range(count))


def train(
    documents: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> dict[str, bytes]:
    """The dictionary of each language, from a sample chosen by a hash of the id.

    Rows without language, text or id are ignored. The sample has about `sample_rows`
    documents for each language, however many there are, and all have an equal share
    of the dictionary. A text that is longer than its share gives pieces from all its
    parts. The most frequent language comes first.
    """
    labelled = documents.select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("draw")
    ).where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull() & (F.length(text_col) > 0))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    shares = {lang: DICTIONARY_BYTES // min(n, sample_rows) - 1 for lang, n in counts.items()}

    @F.arrow_udf("binary")
    def pieces(langs: pa.Array, texts: pa.Array) -> pa.Array:
        both = zip(langs.to_pylist(), texts.to_pylist())
        return pa.array([pieces_of(letters_of(text), shares[lang]) for lang, text in both], pa.binary())

    chance = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, sample_rows / n))))
    drawn = labelled.where(F.pmod("draw", F.lit(1 << 30)) < chance[F.col("lang")] * (1 << 30))
    sample: dict[str, list[bytes]] = {}
    for row in sorted(drawn.select("draw", "lang", pieces("lang", "text").alias("pieces")).collect()):
        sample.setdefault(row["lang"], []).append(bytes(row["pieces"]))
    frequent = sorted(sample, key=lambda lang: (-counts[lang], lang))
    # More documents than expected may have been drawn; then each gives a little less.
    return {lang: b"\n".join(p[: DICTIONARY_BYTES // len(sample[lang]) - 1] for p in sample[lang]) for lang in frequent}


class Classifier:
    def __init__(self, dictionaries: dict[str, bytes]):
        self.compressors = {}
        for lang, content in dictionaries.items():
            settings = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, source_size=BLOCK_BYTES, dict_size=len(content),
                write_checksum=False, write_content_size=False, write_dict_id=False,
            )
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=settings)
            self.compressors[lang] = zstandard.ZstdCompressor(compression_params=settings, dict_data=known)

    def __call__(self, text: str | None) -> tuple[str, float, bool]:
        """The language, the runner-up's share of both sizes, and whether the margin is wide enough.

        The more frequent language wins a tie.
        """
        data = letters_of(text)
        if not self.compressors or not data:
            return UNDETERMINED, 0.0, False
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = {lang: sum(len(c.compress(b)) for b in blocks) for lang, c in self.compressors.items()}
        lang = min(sizes, key=sizes.get)
        best = sizes.pop(lang)
        second = min(sizes.values(), default=best)
        return lang, second / (best + second), second >= best * (1 + MIN_MARGIN)


def with_language(documents: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text") -> DataFrame:
    """Adds `lang_pred`, `lang_score` (0.5 is a tie) and `lang_reliable`.

    Texts that are NULL, empty or without any letter get "und" and score 0. All
    rows and other columns are kept.
    """
    shared = documents.sparkSession.sparkContext.broadcast(dictionaries)

    @F.arrow_udf("lang string, score double, reliable boolean")
    def classify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = Classifier(shared.value)
        fields = [("lang", pa.string()), ("score", pa.float64()), ("reliable", pa.bool_())]
        for texts in columns:
            found = [dict(zip(("lang", "score", "reliable"), classifier(t.as_py()))) for t in texts]
            yield pa.array(found, pa.struct(fields))

    found = documents.withColumn("_language", classify(documents[text_col]))
    return found.withColumns(
        {
            "lang_pred": F.col("_language.lang"),
            "lang_score": F.col("_language.score"),
            "lang_reliable": F.col("_language.reliable"),
        }
    ).drop("_language")
