"""Toxicity scoring with a weighted finite-state grammar fitted to labelled documents.

`transducers` scores each clause, and a document's evidence is the sum of its clause scores. Labels
are used in three ways. They extend a small English insult lexicon with the words and stems that
indicate toxicity in this corpus, in any language. They identify negation cues. And they calibrate
the grammar's pattern weights, the logistic curve that maps evidence to a probability, and a length
correction, which is needed because longer texts contain more chance matches.
"""

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.llm import transducers
from tickerloom.llm.batches import split_batches_by_bytes, find_run_bounds
from tickerloom.llm.calibration import calibrate
from tickerloom.llm.columns import doc_id, text_bytes
from tickerloom.llm.scratch import save
from tickerloom.llm.shingles import shingle_hashes

# Default English cue words for each grammar symbol.
ENGLISH_CUES = {
    transducers.PERSON: "you your you're yourself yourselves u ur him her them he's she's they're",
    transducers.QUANTIFIER: "all each every both any some one single last of",
    transducers.THING: "it that this these those",
    transducers.COPULA: "is was are were seems sounds looks",
    transducers.PAUSE: ", : – —",
    transducers.INTENT: "will i'll we'll gonna going should must want wanna go let's",
    transducers.VIOLENCE: "kill murder shoot stab strangle lynch torture punch hurt destroy",
    transducers.NEGATION: "not no never nobody isn't aren't wasn't don't doesn't won't wouldn't",
    transducers.REPORT: "said says wrote called calling claimed reported quoted shouted accused",
    transducers.QUOTE: '" “ ” „ « »',
}
ENGLISH_INSULTS = dict.fromkeys(
    "idiot moron imbecile cretin stupid scum loser bastard asshole jerk".split(), 0.9
)

_WORD_RE = re.compile(r"\w+(?:'\w+)*")
_TOKEN_RE = re.compile(rf"{_WORD_RE.pattern}|[^\w\s]")
_CLAUSE_END_RE = re.compile(r"[.!?;\n]|\bbut\b")
# A lexicon term is either a word or a stem of one of these lengths followed by the wildcard.
_STEM_LENGTHS, _STEM_MARK = range(3, 9), "*"
# A stem must be a prefix of at least this many distinct words in toxic examples.
_MIN_WORD_FORMS = 3

# Minimum association with toxic examples, as a log-likelihood ratio, for a candidate term.
_MIN_ASSOCIATION_SCORE = 5.0
_MIN_ATTRIBUTION = 0.1
_EM_STEPS = 10
# Additive smoothing: pseudo-count of clean examples added when computing a term's weight.
_SMOOTHING_COUNT = 4
# Minimum number of observed or expected toxic examples needed to evaluate a cue.
_MIN_CUE_EXAMPLES = 8
# Maximum ratio of observed to expected toxic examples for a word to count as a negation.
_MAX_NEGATED_TOXIC_RATIO = 0.1
_COUNT_BATCH_BYTES = 8 << 20
_MINHASH_SHINGLE_WORDS = 3
_TERM_COUNTS_SCHEMA = pa.schema(
    {
        "term": pa.string(),
        "clean": pa.int64(),
        "toxic": pa.list_(pa.int64()),
        "forms": pa.list_(pa.string()),
    }
)
_ANALYSIS_SCHEMA = pa.schema(
    {
        "evidence": pa.float64(),
        "matches": pa.list_(
            pa.struct({"patterns": pa.int32(), "strength": pa.float64()})
        ),
        "lead_ins": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted insult `lexicon`, a grammar, and a logistic curve from evidence to probability."""

    lexicon: Mapping[str, float] = field(default_factory=ENGLISH_INSULTS.copy)
    cues: Mapping[str, str] = field(default_factory=ENGLISH_CUES.copy)
    grammar: transducers.Grammar = transducers.Grammar()
    bias: float = -4.0
    slope: float = 5.0
    length_slope: float = 0.0

    def evidence(self) -> Column:
        """Return the sum of the clause scores of `text`, or 0 if it is null or empty."""

        @F.arrow_udf("double")
        def clause_evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            analyzer = ClauseAnalyzer(self)
            for texts in batches:
                totals = [
                    sum(analyzer.clause_scores(_normalize_text(text))) for text in texts
                ]
                yield pa.array(totals, pa.float64())

        return clause_evidence(text_bytes())

    def score(self) -> Column:
        """Return the probability that `text` is toxic.

        Texts are never truncated, and each can need up to ten times its size in task memory.
        """
        return self.probability(self.evidence(), _log_length())

    def probability(self, evidence: Column, log_length: Column) -> Column:
        """Apply the logistic curve to `evidence`. `log_length` is log1p of the text size in kB."""
        logit = (
            self.bias + self.slope * F.log1p(evidence) + self.length_slope * log_length
        )
        return 1 / (1 + F.exp(-logit))


class ClauseAnalyzer:
    """Runs a model's grammar over texts inside a task."""

    def __init__(self, model: ToxicityModel) -> None:
        self._lexicon = model.lexicon
        self._reach = model.grammar.reach
        self._machine = model.grammar.compile()
        self._cues = {
            word: cue for cue, words in model.cues.items() for word in words.split()
        }
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in [*model.lexicon, *model.cues[transducers.VIOLENCE].split()]:
            self._triggers.add_word(term.removesuffix(_STEM_MARK))
        self._triggers.make_automaton()

    def clause_scores(self, text: str) -> list[float]:
        """Score the clauses of lowercase `text` that may contain an insult or a violent term."""
        return [
            self._machine.score(map(self._symbol, words))
            for words in self._clauses(text)
        ]

    def reading(self, text: str) -> dict:
        """Extract the features used for fitting from lowercase `text`.

        Returns `evidence`, `matches` (the total strength per combination of patterns) and
        `lead_ins` (the words common to the context windows preceding all of the insults).
        """
        evidence, strengths, contexts = 0.0, Counter(), []
        for words in self._clauses(text):
            symbols = list(map(self._symbol, words))
            for arc, strength in self._machine.matches(symbols):
                evidence += arc.weight * strength
                strengths[arc.patterns] += strength
            for i, (symbol, _) in enumerate(symbols):
                if symbol == transducers.INSULT:
                    contexts.append(set(words[max(i - self._reach, 0) : i]))
        lead_ins = (
            sorted(filter(_WORD_RE.fullmatch, set.intersection(*contexts)))
            if contexts
            else []
        )
        return {
            "evidence": evidence,
            "matches": sorted(strengths.items()),
            "lead_ins": lead_ins,
        }

    def _clauses(self, text: str) -> Iterator[list[str]]:
        match_ends = [
            end
            for end, length in self._triggers.iter(text)
            if end < length or not text[end - length].isalnum()
        ]
        if not match_ends:
            return
        boundaries = [
            0,
            *(match.end() for match in _CLAUSE_END_RE.finditer(text)),
            len(text),
        ]
        for i in sorted(
            {bisect_right(boundaries, match_end) for match_end in match_ends}
        ):
            yield _TOKEN_RE.findall(text, boundaries[i - 1], boundaries[i])

    def _symbol(self, word: str) -> tuple[str, float]:
        if word in self._cues:
            return self._cues[word], 1.0
        weight = max(self._lexicon.get(term, 0) for term in _expand_word_to_terms(word))
        return (transducers.INSULT, weight) if weight else (transducers.OTHER, 1.0)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    prior: ToxicityModel = ToxicityModel(),
    max_examples: int = 200_000,
) -> ToxicityModel:
    """Fit a model to the `text` of `docs` labelled `toxic` (1) or not (0), starting from `prior`.

    At most `max_examples` labelled ids are sampled by hash, which bounds the data broadcast and
    collected to the driver. All of their terms are counted, and every term associated with toxic
    examples is a lexicon candidate. The result is independent of partitioning. Examples are
    deduplicated, otherwise every word of a heavily duplicated text would look like an insult.
    Null labels and ids are ignored, and an id with conflicting labels is treated as toxic. Returns
    `prior` unless both classes are present. Cues and patterns that appear in no example keep their
    prior values.
    """
    sampled_labels = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy(doc_id())
        .agg(F.expr("max(int(toxic)) = 1 as toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select(doc_id(), text_bytes())
    deduped_labels = (
        texts.join(F.broadcast(save(sampled_labels, "labelled")), "doc_id")
        .groupBy("toxic", _near_duplicate_key())
        .agg(F.expr("min(doc_id) as doc_id"))
    )
    deduped_labels = save(
        deduped_labels.select("doc_id", "toxic").distinct(), "examples"
    )
    class_counts = dict(deduped_labels.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return prior

    examples = texts.join(F.broadcast(deduped_labels), "doc_id")
    base_rate = class_counts[True] / sum(class_counts.values())
    terms = save(_find_toxic_terms(examples, base_rate), "terms")
    model = replace(
        prior, lexicon={**prior.lexicon, **_fit_term_weights(terms, base_rate)}
    )
    features = _analyze_examples(model, examples)
    # Learn cues before pattern weights, or one false negation cue would weaken all negations.
    cues = _learn_negation_cues(_calibrate_model(model, features, free=()), features)
    if cues != model.cues:
        model = replace(model, cues=cues)
        features = _analyze_examples(model, examples)
    # Clean examples that the grammar already down-weights should not lower their insults' weights.
    strength_sql = "aggregate(matches.strength, 0D, (total, part) -> total + part)"
    mitigated_ids = features.where(
        f"not toxic and evidence < {strength_sql} / 2"
    ).select("doc_id")
    if not mitigated_ids.isEmpty():
        terms = save(
            _discount_clean_counts(
                terms, examples.join(F.broadcast(mitigated_ids), "doc_id")
            ),
            "terms",
        )
        model = replace(
            model, lexicon={**prior.lexicon, **_fit_term_weights(terms, base_rate)}
        )
        features = _analyze_examples(model, examples)
    return _calibrate_model(model, features, free=transducers.PATTERNS)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows scoring below `threshold`. Rows are scored independently, with no shuffle."""
    return docs.where(model.score() < threshold)


def _normalize_text(text: pa.Scalar) -> str:
    return text.as_py().decode(errors="replace").lower().replace("’", "'")


def _log_length() -> Column:
    return F.log1p(F.length(text_bytes()) / 1000)


def _near_duplicate_key() -> Column:
    """Return a single MinHash of `text`, shared by exact duplicates and most near-duplicates."""

    @F.arrow_udf("long")
    def min_hash(texts: pa.Array) -> pa.Array:
        hash_sets = (
            shingle_hashes(text.as_py(), _MINHASH_SHINGLE_WORDS).view(np.int64)
            for text in texts
        )
        return pa.array(
            [hashes[0] if len(hashes) else 0 for hashes in hash_sets], pa.int64()
        )

    return min_hash("text")


def _expand_word_to_terms(word: str) -> list[str]:
    return [
        word,
        *(word[:length] + _STEM_MARK for length in _STEM_LENGTHS if length < len(word)),
    ]


def _find_toxic_terms(examples: DataFrame, base_rate: float) -> DataFrame:
    """Return each `term` associated with toxicity, its `toxic` example ids and `clean` count."""
    n_toxic = F.size("toxic")
    toxic_rate = n_toxic / (n_toxic + F.col("clean"))
    log_likelihood_ratio = n_toxic * F.ln(toxic_rate / base_rate) + F.zeroifnull(
        F.col("clean") * F.ln((1 - toxic_rate) / (1 - base_rate))
    )
    return (
        _count_terms_per_batch(examples)
        .groupBy("term")
        .agg(
            F.expr("sum(clean) as clean"),
            F.expr(
                "collect_list(struct(toxic, forms)) filter (where size(toxic) > 0) as found"
            ),
        )
        .selectExpr(
            "term",
            "clean",
            "size(array_distinct(flatten(found.forms))) as forms",
            "sort_array(array_distinct(flatten(found.toxic))) as toxic",
        )
        .where(
            (toxic_rate > (1 + 2 * base_rate) / 3)
            & (log_likelihood_ratio >= _MIN_ASSOCIATION_SCORE)
        )
        .where(
            ~F.col("term").endswith(_STEM_MARK) | (F.col("forms") >= _MIN_WORD_FORMS)
        )
    )


def _discount_clean_counts(
    terms: DataFrame, mitigated_examples: DataFrame
) -> DataFrame:
    """Subtract the `mitigated_examples` containing each term from that term's `clean` count."""
    counts = (
        _count_terms_per_batch(mitigated_examples)
        .groupBy("term")
        .agg(F.expr("sum(clean) as excused"))
    )
    return terms.join(counts, "term", "left").selectExpr(
        "term", "toxic", "clean - zeroifnull(excused) as clean"
    )


def _count_terms_per_batch(examples: DataFrame) -> DataFrame:
    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _COUNT_BATCH_BYTES):
            yield _count_terms(batch)

    return examples.mapInArrow(count_terms, from_arrow_schema(_TERM_COUNTS_SCHEMA))


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the `clean` example count and the `toxic` example ids for each term in a batch.

    `forms` lists the words in toxic examples that match the term, capped at `_MIN_WORD_FORMS`.
    """
    word_lists = (
        list(set(_WORD_RE.findall(_normalize_text(text)))) for text in batch["text"]
    )
    words_by_row = pa.array(word_lists, pa.list_(pa.string()), size=len(batch))
    words = words_by_row.flatten().dictionary_encode()
    terms_by_word = pa.array(
        map(_expand_word_to_terms, words.dictionary.to_pylist()), pa.list_(pa.string())
    )
    terms = terms_by_word.flatten().dictionary_encode()
    terms_by_word = pa.ListArray.from_arrays(terms_by_word.offsets, terms.indices)
    occurrences = terms_by_word.take(words.indices)
    occurrence_rows = (
        pc.list_parent_indices(words_by_row)
        .take(pc.list_parent_indices(occurrences))
        .to_numpy()
    )

    pair_keys = np.sort(
        occurrences.flatten().to_numpy().astype(np.int64) * len(batch) + occurrence_rows
    )
    term_idx, row_idx = np.divmod(
        pair_keys[find_run_bounds(pair_keys)[:-1]], len(batch)
    )
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[row_idx]
    clean_counts = np.bincount(term_idx[~is_toxic], minlength=len(terms.dictionary))
    toxic_ids = _group_values_by_index(
        term_idx[is_toxic], batch["doc_id"].take(row_idx[is_toxic]), len(clean_counts)
    )

    in_toxic_row = batch["toxic"].take(pc.list_parent_indices(words_by_row))
    toxic_words = words.indices.filter(in_toxic_row).unique()
    toxic_word_terms = terms_by_word.take(toxic_words)
    source_words = words.dictionary.take(
        toxic_words.take(pc.list_parent_indices(toxic_word_terms))
    )
    forms = _group_values_by_index(
        toxic_word_terms.flatten().to_numpy(), source_words, len(clean_counts)
    )
    forms = pc.list_slice(forms, 0, _MIN_WORD_FORMS)
    return pa.record_batch(
        [terms.dictionary, clean_counts, toxic_ids, forms], _TERM_COUNTS_SCHEMA
    )


def _group_values_by_index(
    indices: np.ndarray, values: pa.Array, n_groups: int
) -> pa.ListArray:
    """Group `values` by `indices`, returning one list for each index in `range(n_groups)`."""
    order = np.argsort(indices, kind="stable")
    offsets = np.searchsorted(indices[order], np.arange(n_groups + 1))
    return pa.ListArray.from_arrays(offsets, values.take(order))


def _fit_term_weights(terms: DataFrame, base_rate: float) -> dict[str, float]:
    """Estimate how much each term raises toxicity probability, from 0 (no effect) to 1 (certain).

    Each toxic example is first attributed to its terms by EM on a noisy-OR model, so terms that
    merely co-occur with real insults are explained away and dropped. Stems shared by several
    insults are kept to generalize to unseen word forms. A term has at most one row per labelled
    example, which bounds the size of the window partitions.
    """
    term_counts = terms.withColumn("seen", F.size("toxic") + F.col("clean"))
    attributions = term_counts.selectExpr(
        "term", "seen", "explode(toxic) as example", "0.5D as credit"
    )
    noisy_or = -F.expm1(
        F.sum(F.log1p(-F.col("credit"))).over(Window.partitionBy("example"))
    )
    expected_count = F.sum(F.col("credit") / F.col("explained")).over(
        Window.partitionBy("term")
    )
    for _ in range(_EM_STEPS):
        attributions = attributions.withColumn("explained", noisy_or)
        attributions = attributions.withColumn(
            "credit", expected_count / (F.col("seen") + 1)
        )
    attributed_df = (
        attributions.where(F.col("credit") >= _MIN_ATTRIBUTION)
        .select("term")
        .distinct()
    )
    attributed_terms = [row.term for row in attributed_df.collect()]
    stem_counts = Counter(
        stem for term in attributed_terms for stem in _expand_word_to_terms(term)[1:]
    )
    selected_terms = {
        *attributed_terms,
        *(stem for stem, n_forms in stem_counts.items() if n_forms >= _MIN_WORD_FORMS),
    }
    weight = (F.size("toxic") / (F.col("seen") + _SMOOTHING_COUNT) - base_rate) / (
        1 - base_rate
    )
    selected_df = terms.sparkSession.createDataFrame(
        pa.table({"term": pa.array(selected_terms, pa.string())})
    )
    return dict(
        term_counts.join(selected_df, "term")
        .where(weight > 0)
        .select("term", weight)
        .collect()
    )


def _analyze_examples(model: ToxicityModel, examples: DataFrame) -> DataFrame:
    """Compute the `length` and `ClauseAnalyzer.reading` features of each example.

    If an id has several texts, the features with the highest evidence are kept.
    """

    @F.arrow_udf(from_arrow_schema(_ANALYSIS_SCHEMA))
    def analyze(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        analyzer = ClauseAnalyzer(model)
        for texts in batches:
            yield pa.array(
                [analyzer.reading(_normalize_text(text)) for text in texts],
                pa.struct(_ANALYSIS_SCHEMA),
            )

    features = (
        examples.select(
            "doc_id",
            "toxic",
            analyze("text").alias("found"),
            _log_length().alias("length"),
        )
        .groupBy("doc_id", "toxic")
        .agg(F.expr("max(found) as found"), F.expr("max(length) as length"))
    )
    return save(features.select("doc_id", "toxic", "length", "found.*"), "readings")


def _learn_negation_cues(
    model: ToxicityModel, features: DataFrame
) -> Mapping[str, str]:
    """Return the model's cues with the negation words updated from the labels.

    A word is added if examples where it precedes the insults are rarely toxic, although the model
    predicts that many are. An existing negation is removed if most such examples are toxic.
    """
    probability = model.probability(F.col("evidence"), F.col("length"))
    word_stats = (
        features.select(
            F.explode("lead_ins").alias("word"), "toxic", probability.alias("chance")
        )
        .groupBy("word")
        .agg(
            *map(
                F.expr, ["count(*) n", "count_if(toxic) toxic", "sum(chance) expected"]
            )
        )
        .selectExpr(
            "word",
            f"expected >= {_MIN_CUE_EXAMPLES} and toxic <= expected * {_MAX_NEGATED_TOXIC_RATIO} as excuses",
            f"toxic >= {_MIN_CUE_EXAMPLES} and 2 * toxic > n as is_idle",
        )
    )
    negations = model.cues.get(transducers.NEGATION, "").split()
    is_update_candidate = F.col("excuses") | F.col("is_idle") & F.col("word").isin(
        negations
    )
    is_negation_by_word = dict(
        word_stats.where(is_update_candidate).select("word", "excuses").collect()
    )
    new_negations = is_negation_by_word.keys() - " ".join(model.cues.values()).split()
    updated_negations = [
        word for word in negations if is_negation_by_word.get(word, True)
    ] + sorted(new_negations)
    if updated_negations == negations:
        return model.cues
    return {**model.cues, transducers.NEGATION: " ".join(updated_negations)}


def _calibrate_model(
    model: ToxicityModel, features: DataFrame, free: Sequence[str]
) -> ToxicityModel:
    """Return `model` with its logistic curve and `free` pattern weights fitted to `features`."""
    examples = (
        features.select("doc_id", "toxic", "length", "matches")
        .toArrow()
        .sort_by("doc_id")
    )
    coefficients = model.bias, model.slope, model.length_slope
    (bias, slope, length_slope), grammar = calibrate(
        examples, coefficients, model.grammar, free
    )
    return replace(
        model, grammar=grammar, bias=bias, slope=slope, length_slope=length_slope
    )
