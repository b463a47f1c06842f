from helpers import customer, feed, product, sale

from tallyspark import session
from tallyspark.sources import feeds


def test_repeated_lines_are_read_once(spark, tmp_path, monkeypatch):
    """Lines delivered twice count once; the others are read from the feed and not written again."""
    made = {"customers": [customer(n) for n in range(40)], "products": [product(1)], "sales": [sale(n, 1, 1) for n in range(3)]}
    for entity, rows in made.items():
        lines = feed(spark, entity, rows)
        lines.union(lines.where("line_no < 4")).write.parquet(f"{tmp_path}/{feeds.FEED_TABLES[entity]}.parquet")
    for most in (session.BROADCAST_MARKS, 1):
        monkeypatch.setattr(session, "BROADCAST_MARKS", most)
        feeds._LINES_MEMO.clear()
        lines = feeds.all_feed_lines(spark, str(tmp_path))
        assert {e: lines[e].count() for e in lines} == {"customers": 40, "products": 1, "sales": 3}
        assert lines["customers"].distinct().count() == 40
        from_feed = [f for f in lines["customers"].inputFiles() if "customer_feed.parquet" in f]
        assert bool(from_feed) == (most > 1)
