import datetime as dt
import json
import os
import random
import tempfile
import zipfile
from matchlake.session import apply_job_settings
from matchlake.sources import lookups


class Stream:
    """A file that can't go back, so that sizes and checksums follow the data of each member."""

    def __init__(self, file):
        self.file = file

    def write(self, data):
        return self.file.write(data)

    def flush(self):
        self.file.flush()


def test_team_lookup_csv_and_alias_titles(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="matchlake-csv-"), "teams.csv")
    with open(path, "w") as fh:
        fh.write("team_variant,team_canonical,team_short_name\nOld Name,New Name,NEW\nNew Name,New Name,NEW\n")
    rows = lookups.read_team_lookup_csv(spark, path).collect()
    assert [tuple(r) for r in rows] == [("Old Name", "New Name", "NEW"), ("New Name", "New Name", "NEW")]
    aliases = lookups.venue_aliases_from_pairs(spark, [("Ground A", "Ground_A"), ("Ground A, Town", "Ground_A"), ("B", "B_Park")])
    titles = lookups.venue_titles_to_fetch(aliases, "https://example.org/summary/").collect()
    assert [(r.wiki_title, r.url) for r in titles] == [
        ("B_Park", "https://example.org/summary/B_Park"), ("Ground_A", "https://example.org/summary/Ground_A")]


def test_scans_hold_few_documents_at_once(spark):
    key = "spark.sql.parquet.columnarReaderBatchSize"
    spark.conf.set(key, "4096")
    apply_job_settings(spark)
    assert int(spark.conf.get(key)) == 256
    spark.conf.set(key, "100")
    apply_job_settings(spark)
    assert int(spark.conf.get(key)) == 100
    spark.conf.set(key, "256")
