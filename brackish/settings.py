"""Job settings for selecting source data. The defaults select coastal perch and eelpout."""

from dataclasses import dataclass

from brackish.vocabulary import EXCLUDED_PURPOSES


@dataclass(frozen=True)
class Scope:
    """Filter criteria for the service results a job processes. The year range is inclusive."""

    species: tuple[str, ...] = ("Abborre", "Tanglake")
    habitat: str = "HAV-BRACKV"
    medium: str = "Biota"
    first_year: int = 2014
    last_year: int = 2023
    excluded_purposes: tuple[str, ...] = EXCLUDED_PURPOSES

    def __post_init__(self) -> None:
        if isinstance(self.species, str) or not self.species:
            raise ValueError("species must be a sequence of at least one name")
        if not 1 <= self.first_year <= self.last_year <= 9999:
            raise ValueError(
                f"not a range of years: {self.first_year} to {self.last_year}"
            )

    @property
    def years(self) -> range:
        return range(self.first_year, self.last_year + 1)


@dataclass(frozen=True)
class Conventions:
    """Flags that let callers opt out of two legacy behaviours of the published tables.

    ``fix_early_july`` counts July 1 to 9 as spring; by default these days have no season.
    ``match_null_keys`` treats all results with a null sample id as one sample, and all with a null
    station name as one station; when disabled, they get no fractions and no position.
    """

    fix_early_july: bool = False
    match_null_keys: bool = True


@dataclass(frozen=True)
class SheetScope:
    """The stations and analyte columns that a job selects from a wide sheet.

    ``analyte_ranges`` are inclusive column ranges, given by their first and last heading.
    ``excluded_headings`` are the congener totals that fall within these ranges.
    """

    sheet_name: str = "miljogifter_fisk_2010_2023"
    stations: tuple[str, ...] = ("Lilla Värtan", "Strömmen", "Brunnsviken")
    analyte_ranges: tuple[tuple[str, str], ...] = (
        ("PCB28 µg/kg vv muskel", "PBDE209 µg/kg vv muskel"),
        ("PCB 28 ng/g lipid muskel", "PCB180 ng/g lipid muskel"),
        ("PBDE 47* ng/g lipid muskel", "PBDE-209* ng/g lipid muskel"),
        ("HBCD* ng/g lipid muskel", "HBCD* ng/g lipid muskel"),
        ("HBCD µg/kg vv muskel", "HBCD µg/kg vv muskel"),
        ("PFOS (MB) µg/kg vv muskel", "Kvicksilver (MB) µg/kg vv muskel"),
    )
    excluded_headings: tuple[str, ...] = (
        "SummaPCB7 µg/kg vv muskel",
        "SummaPCB6_lipidnorm (MB) muskel",
    )

    def __post_init__(self) -> None:
        if isinstance(self.stations, str) or not self.stations:
            raise ValueError("stations must be a sequence of at least one name")
