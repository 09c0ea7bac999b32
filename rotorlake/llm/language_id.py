"""Language identification using unigram models that sum over all segmentations of a text.

Each language has its own probabilities for the pieces of one fixed public vocabulary, fitted by
expectation maximisation (EM). The vocabulary itself is never trained.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rotorlake.llm import arrays
from rotorlake.llm.corpus import null_to_empty, read_corpus, tokenizer_file
from rotorlake.llm.lattice import Lattice, PieceTrie
from rotorlake.llm.storage import temporary_store

VOCABULARY = "piece_bpe_32k.model"
UNDETERMINED = "und"

# Caps the size of the broadcast model, which holds one value per language and vocabulary piece.
MAX_LANGUAGES = 500

# Weight of the shared background distribution, so that one unseen word cannot rule out a language.
_SMOOTHING = 0.01

# Size limits for each block split into words and for each lattice. Cells are bytes * languages.
_BLOCK_BYTES = 6 << 20
_BLOCK_CELLS = 1 << 27
_LATTICE_CELLS = 1 << 17
_HASH_RANGE = 1 << 40


def read_pieces(model_file: str) -> list[bytes]:
    """Return the lower-case alphabetic pieces of a SentencePiece model, plus all single bytes."""
    model = SentencePieceProcessor(model_file=model_file)
    pieces = (
        model.id_to_piece(piece_id).replace("▁", " ") for piece_id in range(len(model))
    )
    word_pieces = {
        p.encode() for p in pieces if p.removeprefix(" ").isalpha() and p == p.lower()
    }
    return sorted(word_pieces | {bytes([byte]) for byte in range(256)})


def _has_letter(text: Column | str) -> Column:
    return null_to_empty(text).rlike(r"\p{L}")


def _posteriors(texts: pa.Array, trie: PieceTrie, log_p: np.ndarray) -> np.ndarray:
    """Return posteriors with shape (languages, texts). Each distinct word is scored once."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten().dictionary_encode()
    letters = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL\pM]+", " "
    )
    prefixed = pc.binary_join_element_wise(
        "", pc.ascii_ltrim(letters.cast(pa.string()), " "), " "
    )
    words = pc.ascii_rtrim(prefixed, " ").dictionary_encode()
    chunks = arrays.slices_by_bytes(words.dictionary, _LATTICE_CELLS // log_p.shape[1])
    scores = np.hstack(
        [Lattice(trie, words.dictionary[c]).log_likelihoods(log_p) for c in chunks]
    )
    word_idx = words.indices.to_numpy()[tokens.indices.to_numpy()]
    text_idx = token_lists.value_parent_indices().to_numpy()
    log_likelihoods = np.array(
        [np.bincount(text_idx, row[word_idx], len(texts)) for row in scores]
    )
    odds = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    return odds / odds.sum(axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """Unigram log probabilities for each language.

    `log_p` has a row for each of `pieces` and a column for each of the sorted `languages`.
    """

    languages: list[str]
    pieces: list[bytes]
    log_p: np.ndarray

    def predict(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a struct of `lang_pred` and `score`, its posterior under a uniform prior.

        Long texts are not truncated. Ties resolve to the first language. Returns `und` with a
        score of 0 if the text is null or has no letters, or if the model has no languages.
        """
        unknown = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return unknown
        model_bc = spark.sparkContext.broadcast(
            (self.languages, self.pieces, self.log_p)
        )

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            languages, pieces, log_p = model_bc.value
            trie = PieceTrie(pieces)
            block_bytes = min(_BLOCK_BYTES, _BLOCK_CELLS // len(languages))
            for texts in batches:
                for block in arrays.slices_by_bytes(texts, block_bytes):
                    probs = _posteriors(texts[block], trie, log_p)
                    columns = [
                        pa.array(languages).take(probs.argmax(axis=0)),
                        probs.max(axis=0),
                    ]
                    yield pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

        predicted = predict_language(F.make_valid_utf8(null_to_empty(text)))
        return F.when(_has_letter(text), predicted).otherwise(unknown)


def _expected_counts(
    word_counts: DataFrame, pieces: list[bytes], log_p: np.ndarray
) -> np.ndarray:
    """Run the E-step on word counts and return the expected count per piece and language."""
    model_bc = word_counts.sparkSession.sparkContext.broadcast((pieces, log_p))

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pieces, log_p = model_bc.value
        trie = PieceTrie(pieces)
        counts = np.zeros_like(log_p)
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                lang_batch = batch.filter(pc.equal(batch["language"], language))
                for chunk in arrays.slices_by_bytes(lang_batch["word"], _LATTICE_CELLS):
                    lattice = Lattice(trie, lang_batch["word"][chunk])
                    weights = lang_batch["count"][chunk]
                    counts[:, language] += lattice.expected_counts(
                        log_p[:, language].copy(), weights.to_numpy()
                    )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "amount": counts.ravel()[cells]})

    sums = (
        word_counts.mapInArrow(accumulate_counts, "cell bigint, amount double")
        .groupBy("cell")
        .sum("amount")
    )
    cells, amounts = (column.to_numpy() for column in sums.toArrow().columns)
    return np.bincount(cells, amounts, log_p.size).reshape(log_p.shape)


def fit_language_model(
    labelled: DataFrame,
    model_file: str,
    documents_per_language: int = 5_000,
    rounds: int = 3,
) -> LanguageModel:
    """Fit a model on rows with a non-null `lang` and at least one letter in `text`.

    Samples up to about `documents_per_language` rows per language by hashing `doc_id` and `text`.
    Rows are not deduplicated. Raises `ValueError` if there are more than `MAX_LANGUAGES` labels.
    """
    pieces = read_pieces(model_file)
    sample_hash = F.pmod(F.xxhash64("doc_id", "text"), F.lit(_HASH_RANGE)).alias("draw")
    valid_docs = labelled.filter(F.col("lang").isNotNull() & _has_letter("text"))
    valid_docs = valid_docs.select("lang", "text", sample_hash)
    cutoff = F.min("draw") + documents_per_language / F.count("*") * _HASH_RANGE
    cutoffs = dict(
        valid_docs.groupBy("lang").agg(cutoff).orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(cutoffs) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = list(cutoffs)
    log_p = np.full((len(pieces), len(languages)), -np.log(len(pieces)))
    if not languages:
        return LanguageModel(languages, pieces, log_p)

    language_idx = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    sampled = valid_docs.filter(
        F.col("draw") <= F.get(F.lit(list(cutoffs.values())), language_idx)
    )
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]+"), 0))
    words = sampled.select(language_idx.alias("language"), word.alias("word"))
    words = words.groupBy(
        "language", F.concat(F.lit(" "), "word").alias("word")
    ).count()
    with temporary_store(labelled.sparkSession) as persist:
        words = persist(words)
        for _ in range(rounds):
            counts = _expected_counts(words, pieces, log_p)
            probs = counts / counts.sum(axis=0)
            background = (probs.mean(axis=1, keepdims=True) + 1 / len(pieces)) / 2
            log_p = np.log((1 - _SMOOTHING) * probs + _SMOOTHING * background)
    return LanguageModel(languages, pieces, log_p)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row, predicted from `text` only.

    Duplicate rows and rows with a null id are preserved.
    """
    predicted = documents.select(
        "doc_id", model.predict(documents.sparkSession).alias("best")
    )
    return predicted.select("doc_id", "best.*")


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language score exceeds `min_score`, preserving all columns.

    Rows predicted as `und` score 0 and are dropped. A model with no languages cannot score texts,
    so it drops only those with no letters.
    """
    if not model.languages:
        return documents.filter(_has_letter("text"))
    return documents.filter(model.predict(documents.sparkSession)["score"] > min_score)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the 25% `held_out` split."""
    documents = read_corpus(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_language_model(documents.filter(~held_out), tokenizer_file(VOCABULARY))
    predicted = identify_languages(documents, model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
