"""Post-billing revenue extraction and regional allocation on Apache Spark."""

from ledgerfold.plans.ledger import LedgerPlan
from ledgerfold.plans.run import Pause, RunReport, resume_extraction, run_extraction
from ledgerfold.reports.period_close import period_close
from ledgerfold.runtime import session_builder
from ledgerfold.settings import Mode, RunSettings, VariableNames
from ledgerfold.sources.lease import WriterLease
from ledgerfold.sources.line_archive import LineArchive
from ledgerfold.sources.run_store import FolderStore
from ledgerfold.sources.tables import BillingTables

__version__ = "0.3.0"

__all__ = [
    "BillingTables",
    "FolderStore",
    "LedgerPlan",
    "LineArchive",
    "Mode",
    "Pause",
    "RunReport",
    "RunSettings",
    "VariableNames",
    "WriterLease",
    "period_close",
    "resume_extraction",
    "run_extraction",
    "session_builder",
]
