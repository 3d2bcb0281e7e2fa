"""The text model learns from every document, not from a few of them."""

import numpy as np

from sentryline.llm import modelling


def test_every_document_is_learned_from(spark):
    docs = spark.createDataFrame([(k, f"some made up words of text {k} " * 9) for k in range(6)], "doc_id bigint, text string")
    model = modelling.train(docs, modelling.count_words(docs))
    for k in range(6):
        before = model.network.classes.copy()
        modelling.learn_in_tasks(model, docs.where(f"doc_id = {k}"), "text")
        assert not np.array_equal(before, model.network.classes)


def test_a_long_text_does_not_make_learning_steps_small(monkeypatch):
    """Few streams fit beside a long text, but each step still learns from many tokens."""
    rng, learned = np.random.default_rng(0), []
    predict = modelling.Network.predict

    def counted(self, states, codes, slopes=None):
        learned.append(len(codes))
        return predict(self, states, codes, slopes)

    monkeypatch.setattr(modelling.Network, "predict", counted)
    texts = [rng.integers(0, 50, n).astype(np.int32) for n in (3000, *[60] * 100)]
    modelling.learn(modelling.Network.new(np.ones(modelling.WORDS + modelling.ENDINGS)), texts, 0, 1, streams=modelling.STREAMS)
    assert sum(learned) == 9000 and len(learned) == 1
