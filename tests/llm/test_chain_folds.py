from __future__ import annotations

import numpy as np
import pyarrow as pa

from stockval.llm import toxicity


def test_classifier_chain_trains_on_out_of_fold_predictions(monkeypatch):
    """Each text is a unique token, so only a model trained on that row could predict its label."""
    is_positive = np.random.default_rng(6).random(240) < 0.3
    captured_predictions = []
    original_fit_link = toxicity._fit_link

    def fit_link_spy(term_sets, previous_predictions, *args):
        captured_predictions.append(previous_predictions)
        return original_fit_link(term_sets, previous_predictions, *args)

    monkeypatch.setattr(
        toxicity, "_telling_terms", lambda term_sets, _: np.unique(term_sets.terms)
    )
    monkeypatch.setattr(toxicity, "_fit_link", fit_link_spy)
    texts = pa.array([f"w{n}" for n in range(240)])
    labels = [[int(flag), 0] for flag in is_positive]
    sample = pa.table({"text": texts, "label": labels, "weight": np.ones(240)})
    first_link, _ = toxicity._fit_chain(sample, length=2, folds=3, penalty=0.03)
    in_sample_predictions = first_link.probabilities(
        toxicity.TermSets.of(texts), np.empty((240, 0))
    )
    assert ((in_sample_predictions > 0.5) == is_positive).all()
    assert (
        abs(
            captured_predictions[-1][is_positive].mean()
            - captured_predictions[-1][~is_positive].mean()
        )
        < 0.05
    )
