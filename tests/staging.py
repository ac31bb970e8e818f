"""Small staging tables for the tests. All requests, pages and creatures are made up."""

import json
from datetime import datetime, timedelta

NEW_YEAR = datetime(2026, 1, 1)
STATS = ["hp", "attack", "defense", "special-attack", "special-defense", "speed"]

SCHEMAS = {
    "scrape_requests": "request_id long, page_size int, start_offset long, page_count int, requested_at timestamp",
    "listing_pages": "listing_id long, request_id long, page_limit int, page_offset long, status int, body string, fetched_at timestamp",
    "creature_docs": "doc_id long, listing_id long, page_offset long, url string, status int, body string, fetched_at timestamp",
    "species_docs": "fetch_id long, url string, status int, body string, fetched_at timestamp",
    "generation_docs": "url string, status int, body string, fetched_at timestamp",
}


def day(n):
    return NEW_YEAR + timedelta(days=n)


def creature(i, name=None, types=("tide",), measure=10, species="s1", **extra):
    stats = [{"base_stat": measure, "stat": {"name": s}} for s in STATS]
    entries = [{"slot": n, "type": {"name": t}} for n, t in enumerate(types, 1)]
    return {"id": i, "name": name or f"creature {i}", "weight": 5, "height": 2, "types": entries, "stats": stats, "species": {"url": species}, **extra}


class Staged:
    """Collects requests and fetches, and writes them as a folder of tables."""

    def __init__(self):
        self.rows = {name: [] for name in SCHEMAS}
        self.rows["species_docs"].append((1, "s1", 200, json.dumps({"id": 1, "generation": {"url": "g1"}}), NEW_YEAR))
        self.rows["generation_docs"].append(("g1", 200, json.dumps({"id": 1}), NEW_YEAR))

    def request(self, request_id, size, offset, pages, on=0):
        self.rows["scrape_requests"].append((request_id, size, offset, pages, day(on)))

    def page(self, listing_id, request_id, offset, docs, on=0, status=200):
        """Fetch a page that lists `docs`, a pair of url and document each; documents of None were never fetched."""
        body = json.dumps({"count": 99, "results": [{"url": u} for u, _ in docs]})
        self.rows["listing_pages"].append((listing_id, request_id, 20, offset, status, body, day(on)))
        for url, doc in dict(docs).items():
            if doc is not None:
                self.doc(listing_id, offset, url, doc, on)

    def doc(self, listing_id, offset, url, doc, on=0):
        body = doc if isinstance(doc, str) else json.dumps(doc)
        self.rows["creature_docs"].append((len(self.rows["creature_docs"]), listing_id, offset, url, 200, body, day(on)))

    def write(self, spark, path):
        for name, rows in self.rows.items():
            spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{path}/{name}.parquet")
        return str(path)
