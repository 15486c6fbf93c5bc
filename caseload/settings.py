"""Business settings for the law firm. All timestamps are in UTC."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime

# Opening date of each office. None means it has always been open.
OFFICE_LAUNCHES = {
    "SAT": None,
    "HOU": date(2023, 6, 3),
    "DAL": date(2023, 7, 8),
    "ATX": date(2023, 8, 5),
    "MCTX": date(2023, 11, 10),
    "PHX": date(2024, 4, 27),
}

# The attorney in charge of each department. These names are placeholders.
ATTORNEYS = {"Family": "Family Attorney", "Removal": "Removal Attorney"}


@dataclass(frozen=True)
class ReportSettings:
    """Business parameters for reports and analyses."""

    # Reference date for age calculations and the end date of month-end series.
    as_of: date = date(2025, 2, 28)
    # Date the stored CRM tables were last synced.
    last_sync: date = date(2025, 1, 24)
    # Local time zone as a fixed UTC offset, with no daylight saving time.
    local_zone: str = "-06:00"
    # Decision statuses that indicate a contract.
    contract_statuses: tuple[int, ...] = (1, 5, 6)
    # Matters before this date were entered late, so their signing date is more reliable.
    signing_cutover: date = date(2024, 9, 1)
    # Inclusive time range in which consultations come from the legacy sales system.
    legacy_sales_from: datetime = datetime(2024, 4, 15, 5)
    legacy_sales_to: datetime = datetime(2024, 7, 28, 5)
    office_launches: Mapping[str, date | None] = field(
        default_factory=OFFICE_LAUNCHES.copy
    )
    attorneys: Mapping[str, str] = field(default_factory=ATTORNEYS.copy)
    family_attorney_code: str = "FA"
    # Service account IDs in the legacy case system.
    system_accounts: tuple[int, ...] = (9001, 9002, 9003, 9004)
    # Submission ID reported for an intake that matches only on its short-form ID.
    placeholder_submission_id: int = 999999
    portal_person_url: str = "https://portal.example/person/"
    crm_matter_url: str = "https://crm.example/matter/"
    crm_intake_url: str = "https://crm.example/intake/"
    crm_url_suffix: str = "/view"


@dataclass(frozen=True)
class SyncSettings:
    """Filters that select the CRM records to sync and the stored rows to repair."""

    # Substrings of client names that identify test and training records.
    test_name_tokens: tuple[str, ...] = ("test", "train")
    # Intakes in one of these statuses are synced even without QA approval.
    intake_statuses: tuple[str, ...] = (
        "Remedy Review",
        "Consulted",
        "Contract Sent",
        "Contract Scheduled",
        "Converted",
    )
    intake_cutoff: datetime = datetime(2024, 7, 27, 12, 6, 40)
    matter_cutoff: date = date(2024, 7, 27)
    # CRM user who imported the legacy cases, which the legacy case system already reports.
    excluded_creator: str = "k5U000000IMPORT"
    deposits_from: date = date(2024, 11, 1)
    address_repair_from: datetime = datetime(2024, 10, 1, 5, 56, 58, 541000)
    id_repair_from: datetime = datetime(2025, 1, 1, 5, 56, 58, 541000)
    id_repair_to: datetime = datetime(2025, 1, 31, 5, 56, 58, 541000)
    bridge_cutoff: datetime = datetime(2024, 7, 28, 15, 41, 26, 952000)


REPORT_DEFAULTS = ReportSettings()
SYNC_DEFAULTS = SyncSettings()


def read_day(text: str) -> date:
    """Parse an ISO date string or the literal ``today``."""
    return date.today() if text == "today" else date.fromisoformat(text)
