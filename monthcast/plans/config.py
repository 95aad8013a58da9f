"""Parameters and business rules of the urgent-care and admissions forecasting job.

Everything that the job used to hard-code (run date, horizon, closures,
code lists) is a value here, passed explicitly to the plans.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date

from monthcast.functions.dates import add_months, first_of_month
from monthcast.operators.forecast import Horizon
from monthcast.operators.history import MonthWindow

# Site label of the main emergency department (a constant key of its series).
MAIN_ED_SITE = "Main ED"

# Site label of the urgent treatment centre source.
UTC_SITE = "Northquay UTC"

# Minor-injury site codes and their labels, compared exactly as stored.
MIU_SITE_CODES = {
    "XQ935": "Eastmoor MIU",
    "XQ922": "Westcombe MIU",
}

# The legacy minor-injury system also recorded the treatment centre.
MIU_LEGACY_SITE_CODES = {
    "XQ935": "Eastmoor MIU",
    "XQ922": "Westcombe MIU",
    "XQ906": "Northquay UTC",
}

# Label of the single ambulance-arrivals series.
AMBULANCE_SERIES = "Ambulance"

# Stay bands of admissions: same-day stays versus one day or more.
ZERO_DAY_BAND = "0 Day LoS"
ONE_PLUS_DAY_BAND = "1+ Day LoS"

# National specialty codes that are not acute and so never count as
# non-elective admissions (ranges written out in full).
EXCLUDED_NATIONAL_SPECIALTIES = (
    "199", "223", "290", "291", "331", "344", "345", "346", "360", "424", "499", "501", "560",
    "650", "651", "652", "653", "654", "655", "656", "657", "658", "659", "660", "661", "662",
    "700", "710", "711", "712", "713", "715", "720", "721", "722", "723", "724", "725", "726",
    "727", "840", "920",
)

# Admission cohort: the main hospital's site code and the values of the rules.
MAIN_HOSPITAL_SITE = "xq950"
ELECTIVE_METHOD = "EL"
ORDINARY_ADMISSION_CLASS = "1"
EXCLUDED_UNIT_FLAGS = ("L", "O")
FIRST_EPISODE_FLAG = "Y"
ADMISSIONS_AFTER = "2013-03-31 23:59:59"

# Identity column of each event table. The extracts promise that rows with
# equal identity are exact copies, so distinct rows can be counted on this
# one column instead of shuffling whole rows (free-text notes included).
ROW_IDENTITY = {
    "ed_attendances": "attendance_id",
    "ed_legacy_attendances": "legacy_id",
    "utc_attendances": "attendance_id",
    "miu_attendances": "attendance_id",
    "miu_legacy_attendances": "record_id",
    "inpatient_episodes": "episode_id",
}

# Source windows of the legacy systems (inclusive, as text or dates).
ED_LEGACY_MONTHS = ("201101", "201711")
ED_LEGACY_CAMPUS = "MH"
AMBULANCE_LEGACY_MONTHS = ("201101", "202206")
AMBULANCE_LEGACY_MODE = "1"
AMBULANCE_CURRENT_AFTER = "2022-06-01 23:59:59"
MIU_LEGACY_FROM = date(2011, 1, 1)
MIU_LEGACY_TYPE = "03"
ED_LEGACY_TYPE = "01"

# Stands for every patient who could not be identified.
UNIDENTIFIED_PATIENT = 999999999

# First day of the current main-ED system.
ED_CURRENT_FROM = date(2017, 11, 20)

# Last month that the legacy main-ED system recorded.
ED_LEGACY_LAST_MONTH = date(2022, 6, 1)


@dataclass(frozen=True)
class ForecastRun:
    """One run of the forecasting job.

    ``as_of`` is the run date: its month is incomplete and never used, and the
    anchor month is the month before it. Months of ``exclude_years`` are
    dropped from every history.

    Longer stays reach the warehouse late, so the 1+ day band is not complete
    in the month before the run date. That month is removed from the band,
    which is then anchored on the month before it. ``immature_month`` and
    ``one_plus_anchor`` name other months; ``drop_immature_month=False`` keeps
    every month and anchors the band like all others.
    """

    as_of: date = date(2024, 10, 15)
    horizon: Horizon = field(default_factory=lambda: Horizon(date(2025, 4, 1), date(2031, 3, 1)))
    exclude_years: tuple[int, ...] = (2020,)
    immature_month: date | None = None
    one_plus_anchor: date | None = None
    drop_immature_month: bool = True
    ed_windows: tuple[MonthWindow, ...] = (
        # The on-site GP stream was almost closed from October 2020 to June 2023.
        MonthWindow("department_type", "03", date(2020, 10, 1), date(2023, 6, 1)),
    )
    satellite_windows: tuple[MonthWindow, ...] = (
        # Westcombe minor injury unit was closed from August 2019 to February 2020.
        MonthWindow("site", "Westcombe MIU", date(2019, 8, 1), date(2020, 2, 1)),
    )

    @property
    def anchor_month(self) -> date:
        return add_months(first_of_month(self.as_of), -1)

    @property
    def admissions_immature_month(self) -> date | None:
        """The month to remove from the 1+ day band, if any."""
        return (self.immature_month or self.anchor_month) if self.drop_immature_month else None

    @property
    def admissions_one_plus_anchor(self) -> date:
        """The anchor month of the 1+ day band."""
        immature = self.admissions_immature_month
        default = add_months(immature, -1) if immature == self.anchor_month else self.anchor_month
        return self.one_plus_anchor or default

    @property
    def admissions_windows(self) -> tuple[MonthWindow, ...]:
        m = self.admissions_immature_month
        if m is None:
            return ()
        return (MonthWindow("stay_band", ONE_PLUS_DAY_BAND, m, m),)

    def with_(self, **changes) -> ForecastRun:
        return replace(self, **changes)


DEFAULT_RUN = ForecastRun()
