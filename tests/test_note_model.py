"""The note classifier reaches the required accuracy on held-out notes."""

from carelake.operators import notes
from carelake.sources.tables import Tables


def test_held_out_accuracy(spark, sf01):
    t = Tables(spark, sf01)
    model = notes.fit_note_category_model(t.clinical_notes)
    metrics = notes.evaluate_note_model(model, t.clinical_notes)
    assert metrics["evaluated"] > 100
    assert metrics["accuracy"] >= 0.85
    pred = notes.predict_note_categories(model, t.clinical_notes)
    assert pred.where(pred.predicted_category.isNull()).count() == 0
