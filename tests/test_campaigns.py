import random
from datetime import datetime, timedelta

from opslens.plans import campaigns, campaigns_sql
from tests.conftest import assert_same, duck_for, sf_dir


def test_matches_reference_sql(spark, odd_root):
    for folder in (sf_dir("sf0.001"), odd_root):
        assert_same(campaigns.alert_campaigns_job(spark, folder), duck_for(folder), campaigns_sql.ALERT_CAMPAIGNS_SQL)


def test_a_long_chain_is_one_campaign(spark):
    """Made-up mails: forty in a chain with shuffled ids, a repeated one that shares nothing, and a harmless one."""
    ids = random.Random(5).sample(range(100, 900), 40)
    chain = [(i, f"u{n + k}", "Malicious") for n, i in enumerate(ids) for k in (0, 1)]
    verdicts = spark.createDataFrame(
        [*chain, (7, "alone", "Malicious"), (7, "alone", "Malicious"), (8, "u3", "Good"), (9, "x", None)], "message_id long, url string, verdict string")
    start = datetime(2026, 3, 1)
    mails = spark.createDataFrame([(i, start + timedelta(days=n)) for n, i in enumerate([7, *ids, 8, 9])], "message_id long, received_at timestamp")
    got = {r.message_id: tuple(r)[1:] for r in campaigns.alert_campaigns(verdicts, mails).collect()}
    whole = (min(ids), 40, 41, start + timedelta(days=1), start + timedelta(days=40))
    assert got == {i: whole for i in ids} | {7: (7, 1, 1, start, start)}
