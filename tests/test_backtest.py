"""Tests for walk-forward backtesting of the spam filter. Uses synthetic messages."""

from datetime import UTC, date, datetime, timedelta
from random import Random

import pytest

from inkweave.operators.classify.backtest import (
    assign_periods,
    period_report,
    run_backtest,
)
from inkweave.operators.classify.bayes import NaiveBayes
from inkweave.operators.classify.messages import SCORE_COLUMNS, MessageSet
from tests.comparison import assert_same_rows, sorted_rows

MIDNIGHT = datetime(2024, 3, 1, tzinfo=UTC)


@pytest.fixture
def examples(table):
    """Return a factory that runs `assign_periods` on `(category, message, hours after MIDNIGHT)` rows."""

    def build(rows, days=1):
        timestamps = [
            None if hours is None else MIDNIGHT + timedelta(hours=hours)
            for *_, hours in rows
        ]
        records = [
            (n, *row[:2], None, None, timestamps[n]) for n, row in enumerate(rows)
        ]
        messages = table("text_messages", *records, *records[:1])
        return assign_periods(MessageSet.prepare(messages, {"the"}), messages, days)

    return build


def test_each_day_trains_only_on_prior_days_regardless_of_time_zone(
    examples, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    rows = [
        ("ham", "lunch today", 0),
        ("ham", "lunch", 12),
        ("spam", "prize", 23.99),
        ("spam", "prize prize prize", 24),
        ("spam", "voucher", 30),
        ("spam", "voucher", 31),
        ("spam", "voucher", None),
        (None, "voucher", 1),
        ("ham", "the", 2),
        ("ham", "voucher menu", 100),
    ]
    assert_same_rows(
        sorted_rows(period_report(run_backtest(examples(rows + [("ham", "", 0)] * 2)))),
        [
            (date(2024, 3, 1), 0, 0, 3, 0, 0, 0, 0, 1.0),
            (date(2024, 3, 2), 3, 3, 3, 1, 2, 0, 2, 0.4),
            (date(2024, 3, 5), 6, 4, 1, 0, 0, 1, 0, 0.5),
        ],
    )


def test_period_scores_match_retrained_model(examples, as_on_a_cluster):
    rng = Random(1)
    words = [a + b for a in "abcde" for b in "vwxyz"]
    texts = (" ".join(rng.choices(words, k=rng.randint(1, 5))) for _ in range(60))
    # The first period has a single class, and the first two periods predate the Unix epoch.
    rows = [("spam", "av bw", -600_000)] + [
        (rng.choice(["ham", "ham", "spam"]), text, rng.choice([-500_000, 0, 9_000]))
        for text in texts
    ]
    examples_df = examples(rows, days=7)
    expected = [(0, None, None, None)]
    for (period,) in sorted_rows(examples_df.select("period").distinct())[1:]:
        model = NaiveBayes.fit(
            examples_df.filter(f"period < {period}"), ["ham", "spam"]
        )
        scored = model.predict(
            examples_df.filter(f"period = {period}").select("message_id", "terms")
        )
        expected += sorted_rows(
            scored.selectExpr("message_id", "prediction", *SCORE_COLUMNS)
        )
    predictions = run_backtest(examples_df).select(
        "message_id", "prediction", "score_0", "score_1"
    )
    assert_same_rows(sorted_rows(predictions), sorted(expected))


def test_rejects_zero_day_period(examples):
    with pytest.raises(ValueError, match="at least one day"):
        examples([], days=0)
