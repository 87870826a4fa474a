"""Toxicity: gradients, held-out accuracy and odd rows."""

import random

import numpy as np
import pyarrow as pa

from cardlens.llm import toxicity
from cardlens.llm.toxicity import ToxicityNetwork, score_toxicity, train_toxicity, windows_of


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    network = ToxicityNetwork()
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    x = rng.standard_normal((toxicity.WINDOW, 3, 2 * toxicity.WIDTH)).astype(np.float64)
    mask = (np.arange(toxicity.WINDOW)[:, None, None] < np.array([toxicity.WINDOW, 5, 1])[:, None]).astype(float)
    aim = np.array([0.3, -1.0, 0.5])
    found, _ = network.gradients(x, mask, aim, network.forward(x, mask)[1])
    for name in ("in_f", "own_f", "own_b", "bias_b", "look", "out"):
        at = tuple(0 for _ in network.p[name].shape)
        step, old = 1e-4, network.p[name][at]
        values = []
        for value in (old + step, old - step):
            network.p[name][at] = value
            values.append(float(aim @ network.forward(x, mask)[0]))
        network.p[name][at] = old
        assert abs((values[0] - values[1]) / (2 * step) - found[name][at]) < 1e-3, name


def test_windows_cover_every_word():
    counts = np.array([0, 1, 32, 33, 100, 0])
    starts, owner = windows_of(np.repeat(np.arange(6), counts), 6)
    for text, (count, first) in enumerate(zip(counts, np.cumsum(counts) - counts)):
        own = starts[owner == text] - first
        assert own[0] == 0 and own[-1] + toxicity.WINDOW >= count and (np.diff(own) == toxicity.STEP).all()


def test_held_out_accuracy_and_odd_rows(spark, odd_docs, odd_rows, no_docs):
    # The insults are made-up words.
    rng = random.Random(4)
    texts, labels = [], []
    for i in range(900):
        words = [f"{rng.choice('klmnprst')}{rng.choice('aeiou')}{rng.choice('klmnprst')}{rng.choice('aeiou')}" for _ in range(rng.randrange(5, 150))]
        if i % 3 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["Grublard!", "zwonkish", "flimbert"]))
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    model = train_toxicity(texts[:600], labels[:600])
    scores = model.scores(pa.array(texts[600:]))
    assert ((scores >= 0.3) == np.array(labels[600:])).mean() > 0.95
    rows = score_toxicity(odd_docs, model).collect()
    assert len(rows) == len(odd_rows) and all(0 <= r["score"] <= 1 for r in rows)
    assert score_toxicity(no_docs, model).count() == 0


def test_training_without_both_labels():
    assert 0 < train_toxicity(["a b"], [0]).scores(pa.array(["a", None]))[1] < 0.5
    assert len(train_toxicity([], []).scores(pa.array(["a"]))) == 1
