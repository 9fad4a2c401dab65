"""Run one corpus operator from the command line."""

from roomloom import cli
from roomloom.llm.queries import QUERIES

if __name__ == "__main__":
    cli.main(jobs={query.__name__: query for query in QUERIES})
