"""A made-up delivery, and the staging files as an independent consumer reads them."""

import csv
from datetime import datetime
from pathlib import Path

from roomloom.sources.tables import FEED_COLUMNS, STAGING_COLUMNS

# A made-up delivery of three rooms; the first record spans two lines.
RECORDS = {
    "rooms": (
        'P1|BALL|B/1|"Main <hall>;\nwith ""stage"""|Ballroom|1200.5|40|30|111.5|12.25|9.25|10|200|'
        "150.9|Active|AV|Y|N|2024-03-01|2024-12-31\n"
        "CHAMP| SS8| SS8|(null)||(null)||abc|||||||Active|AV|maybe|||2099-12-31\n"
        "P2|A/B|AB| Annex |East|300|20|15|||||30||Closed|NA|false|1|"
        "2024-06-01 08:30:00|2024-06-03\n"
    ),
    "components": "P1|BALL|W/2|West\nP1|BALL|E1|(null)\nP1|GONE|X|Orphan\n",
    "setups": "P1|BALL|Theatre|Rows|200\nP1|BALL|Banquet|(null)|120\nCHAMP| SS8|(null)||many\n",
}
HEADERS = {feed: "|".join(names) + "\n" for feed, names in FEED_COLUMNS.items()}
NOON = datetime(2024, 5, 3, 12)


def read_published_records(folder: Path) -> list[dict]:
    """Read the only file of a folder the way an independent consumer would."""
    (file,) = folder.iterdir()
    with file.open(newline="") as lines:
        reader = csv.DictReader(
            lines, delimiter="^", escapechar="\\", doublequote=False
        )
        assert reader.fieldnames == list(STAGING_COLUMNS)
        return list(reader)


def list_published_files(output: Path) -> set[tuple[str, int]]:
    """Give the folder and the time of writing of every published file."""
    files = output.glob("output/function_*/*.csv")
    return {
        (str(file.parent.relative_to(output)), file.stat().st_mtime_ns)
        for file in files
    }


def run(run_id, uuid):
    times = {"extracted_at": NOON, "arrived_at": NOON}
    lists = {"property_code": "P1", "uuid": uuid, "sync_type": str(run_id)}
    return {"run_id": run_id, **times, **lists}


def make_feed_file(file_id, run_id, feed, text=None):
    place = {
        "file_id": file_id,
        "run_id": run_id,
        "feed": feed,
        "file_path": f"{feed}.csv",
    }
    return {
        **place,
        "arrived_at": NOON,
        "file_text": text or HEADERS[feed] + RECORDS[feed],
    }


def make_delivery(run_id):
    return [
        make_feed_file(10 * run_id + n, run_id, feed)
        for n, feed in enumerate(FEED_COLUMNS)
    ]
