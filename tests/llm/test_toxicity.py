"""Tests for toxicity filtering. The abusive sentences in this file are synthetic test data."""

import random
import re
from dataclasses import replace

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, random_text, create_df
from tickerloom.llm.scratch import session_settings
from tickerloom.llm.toxicity import (
    ENGLISH_CUES,
    ClauseAnalyzer,
    ToxicityModel,
    drop_toxic,
    fit,
)
from tickerloom.llm.transducers import (
    ABUSE,
    INSULT,
    OTHER,
    PERSON,
    Arc,
    Grammar,
    Transducer,
)

LABEL_SCHEMA = "doc_id long, toxic int"
TOXIC_CLAUSES = [
    "You are an idiot.",
    "I will kill you!",
    "He said nothing. You stupid loser.",
    "It is not raining but you’re a moron",
    "No, you are an idiot.",
    "No, I will kill you.",
    "I will kill all of you.",
    "That was stupid, you idiot.",
]
CLEAN_CLAUSES = [
    "You are not an idiot.",
    'She said "you are an idiot" and was sent out.',
    "He shouted that he will kill you.",
    "I will never hurt you.",
    "I will not hurt any single one of you.",
    "I will kill the process for you.",
    "That was a stupid mistake.",
    "An oxymoron, idiotically long.",
]


def evidence(text):
    return sum(ClauseAnalyzer(ToxicityModel()).clause_scores(text))


def test_word_weight_depends_on_context():
    scores = list(
        map(evidence, ["you idiot", "idiot", "he said idiot", "not an idiot", "you"])
    )
    assert scores == pytest.approx([2.7, 0.9, 0.09, 0.045, 0])
    assert evidence("you. idiot") == evidence("idiot")


def reference_score(words):
    """Score a clause by matching the grammar rules backwards from each word, without a transducer."""
    cue_symbols = dict(zip(ENGLISH_CUES, "PQTC,WVNR'"))
    word_symbols = {
        word: cue_symbols[cue]
        for cue, cue_words in ENGLISH_CUES.items()
        for word in cue_words.split()
    }
    clause = "".join(
        "I" if word == "idiot" else word_symbols.get(word, "o") for word in words
    )
    total = 0
    for pos, symbol in enumerate(clause):
        prefix, weight = clause[:pos], 0
        if symbol == "I":
            is_targeted = re.search(
                "P([^PI]{0,3}I)*[^PI]{0,3}$", prefix.replace(",", "")
            )
            weight = 2.7 if is_targeted else 0.9
        elif symbol == "P":
            weight = 4 * bool(
                re.search("W([^WV]{0,3}V+P)+$", clause[: pos + 1].replace("Q", ""))
            )
        if re.search("N[^,]{0,3}$", prefix.replace("Q", "")):
            weight *= 0.05
        if prefix.count("'") % 2 or "R" in prefix.rpartition("'")[2]:
            weight *= 0.1
        total += weight
    return total


def test_composed_transducer_matches_reference_scorer():
    rng = random.Random(1)
    analyzer = ClauseAnalyzer(ToxicityModel())
    vocabulary = (
        'you you all , will will kill kill not said " idiot idiot ka ka ka'.split()
    )
    for _ in range(5000):
        words = rng.choices(vocabulary, k=rng.randrange(14))
        assert sum(analyzer.clause_scores(" ".join(words))) == pytest.approx(
            reference_score(words)
        )


def test_composition_chains_outputs_and_multiplies_weights():
    def alternating_insult_rule(is_odd, symbol):
        return Arc(not is_odd, INSULT if is_odd and symbol == PERSON else OTHER, 2)

    def abuse_rule(state, symbol):
        return Arc(state, ABUSE if symbol == INSULT else OTHER, 3)

    composed = Transducer.from_rule(False, alternating_insult_rule).compose(
        Transducer.from_rule(0, abuse_rule)
    )
    assert composed.score([(PERSON, 0.5)] * 5) == 6


def test_drop_toxic_scores_clauses_and_keeps_edge_case_rows(spark):
    long_toxic_text = f"{random_text(random.Random(1), 100_000)}. {TOXIC_CLAUSES[0]}"
    clean_rows = [*enumerate(CLEAN_CLAUSES), (0, CLEAN_CLAUSES[0]), *EDGE_CASE_ROWS]
    docs_df = create_df(
        spark, [*clean_rows, *enumerate([*TOXIC_CLAUSES, long_toxic_text])]
    )
    assert to_multiset(drop_toxic(docs_df, ToxicityModel())) == to_multiset(
        create_df(spark, clean_rows)
    )


def test_fit_learns_insults_and_stems_but_not_cooccurring_words(spark):
    rng = random.Random(1)
    insults = ["zorp", *(f"blarg{suffix}" for suffix in "abcdefghijklmnopqrstuvwxy")]
    rows = [(n, random_text(rng, 30)) for n in range(600)] + [
        (600, "harmless"),
        (601, "harmless too"),
    ]
    for n in range(1, 60):
        rows.append(
            (
                -n,
                f"{random_text(rng, 30)} {rng.choice([insults[0], rng.choice(insults)])}",
            )
        )
    rows += [(-n, "harmless zorp") for n in range(60, 90)]
    labels = [(doc_id, int(doc_id < 0)) for doc_id, _ in rows] + [
        (None, 1),
        (9001, None),
        (9002, 0),
    ]
    model = fit(
        create_df(spark, rows + EDGE_CASE_ROWS),
        create_df(spark, labels * 2, LABEL_SCHEMA),
    )
    held_out_rows = [
        (1, "ka Zorp lo"),
        (2, "ka blargz lo"),
        (3, "ka harmless lo"),
        (4, None),
    ]
    assert {
        row.doc_id
        for row in drop_toxic(create_df(spark, held_out_rows), model).collect()
    } == {3, 4}


def test_fit_learns_stem_when_each_form_is_in_separate_batch(spark):
    rng = random.Random(1)
    rows = [(n, random_text(rng, 10)) for n in range(100)]
    rows += [(-n, f"{random_text(rng, 10)} blarg{n}") for n in range(1, 21)]
    labels = [(doc_id, int(doc_id < 0)) for doc_id, _ in rows]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        model = fit(create_df(spark, rows), create_df(spark, labels, LABEL_SCHEMA))
    assert "blarg*" in model.lexicon


def make_labelled_docs(spark, clause_labels, seed, docs_per_clause=60):
    """Return document and label DataFrames for random texts ending in the given clauses.

    Non-toxic documents with no trailing clause are included as well.
    """
    rng = random.Random(seed)
    rows = list(enumerate([*clause_labels.items(), *[("", 0)] * 10] * docs_per_clause))
    docs_df = create_df(
        spark,
        [(doc_id, f"{random_text(rng, 30)}. {clause}") for doc_id, (clause, _) in rows],
    )
    return docs_df, create_df(
        spark, [(doc_id, toxic) for doc_id, (_, toxic) in rows], LABEL_SCHEMA
    )


def count_misclassified(model, docs_df, labels_df):
    predictions_df = docs_df.select(
        "doc_id", (model.score() >= 0.5).cast("int").alias("toxic")
    )
    return predictions_df.exceptAll(labels_df.select("doc_id", "toxic")).count()


def test_fit_learns_new_negation_cue_and_drops_ineffective_cue(spark):
    clauses = {
        "zorp": 1,
        "wel zorp": 1,
        "no zorp": 1,
        "niet wel zorp": 0,
        "niet zorp. zorp": 1,
    }
    clauses |= dict.fromkeys(["niet wel no", "wel no niet", "no niet wel"], 0)
    model = fit(*make_labelled_docs(spark, clauses, seed=1))
    held_out = make_labelled_docs(spark, clauses, seed=2)
    default_cues, fitted_cues = (
        set(cues["negation"].split()) for cues in (ENGLISH_CUES, model.cues)
    )
    assert (fitted_cues - default_cues, default_cues - fitted_cues) == (
        {"niet"},
        {"no"},
    )
    assert count_misclassified(model, *held_out) == 0
    assert count_misclassified(replace(model, cues=ENGLISH_CUES), *held_out) == 120


@pytest.mark.parametrize("is_quoting_toxic", [0, 1])
def test_fit_learns_quoted_abuse_weight_from_labels(spark, is_quoting_toxic):
    clauses = {"idiot": 1, '"idiot"': is_quoting_toxic, "not idiot": 0}
    model = fit(*make_labelled_docs(spark, clauses, seed=1))
    assert count_misclassified(model, *make_labelled_docs(spark, clauses, seed=2)) == 0
    assert (model.grammar.reported > Grammar().reported) == is_quoting_toxic
    assert model.grammar.threat == Grammar().threat


def test_fit_returns_default_model_for_single_class_or_empty_input(spark):
    assert (
        fit(create_df(spark, [(1, "a")]), create_df(spark, [(1, 0)], LABEL_SCHEMA))
        == ToxicityModel()
    )
    assert (
        fit(create_df(spark, []), create_df(spark, [], LABEL_SCHEMA)) == ToxicityModel()
    )
    assert drop_toxic(create_df(spark, []), ToxicityModel()).collect() == []
