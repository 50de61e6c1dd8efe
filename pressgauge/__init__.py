"""Press coverage monitoring on Spark: collect, label, store, score and report on articles."""

from pressgauge.period import DEFAULT_PERIOD, Period
from pressgauge.roster import MIXED, Politician, Roster
from pressgauge.session import build_session

__all__ = ["DEFAULT_PERIOD", "MIXED", "Period", "Politician", "Roster", "build_session"]
