"""Configuration for an extraction run."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from enum import Enum

#: Reserved invoice group IDs. A positive ID identifies the run that claimed the invoice.
WAITING_GROUP = 0
PARKED_GROUP = -1

#: Maps each class name to its bill types. Bills of other types are not extracted.
BillClasses = Mapping[str, Sequence[int]]

#: Bill types: 1 monthly, 3 interim, 4 final, 7 post-final.
STANDARD_CLASSES: BillClasses = {"PERIODIC": (1, 3), "TERMINATION": (4, 7)}
CLASSES_WITHOUT_INTERIM: BillClasses = {"PERIODIC": (1,), "TERMINATION": (4, 7)}


class Mode(str, Enum):
    """A normal run books its source group; an error run also invalidates that group's booking."""

    NORMAL = "normal"
    ERROR = "error"


@dataclass(frozen=True)
class VariableNames:
    """Lookup keys for run settings in ``config_variables``. Mappings are keyed by company ID."""

    module: str = "REVEXT"
    adjustment_pair: str = "DISC_ADJ_REVENUE"
    ratio_region: Mapping[int, str] = field(
        default_factory=lambda: {2: "CO2_DEFAULTREGION"}
    )
    ratio_region_of_others: str = "CO3_DEFAULTREGION"
    plug_code: Mapping[int, str] = field(
        default_factory=lambda: {n: f"CO{n}_INV_DEFAULT REVCODE" for n in (2, 3, 4)}
    )
    plug_region: Mapping[int, str] = field(
        default_factory=lambda: {n: f"CO{n}_INV_DEFAULT REGION" for n in (2, 3, 4)}
    )

    @classmethod
    def from_dict(cls, values: Mapping) -> VariableNames:
        """Build from parsed JSON, converting company IDs from strings to integers."""
        company_mappings = {
            key: {int(company_id): name for company_id, name in names.items()}
            for key, names in values.items()
            if isinstance(names, Mapping)
        }
        return cls(**{**values, **company_mappings})


@dataclass(frozen=True)
class RunSettings:
    """All non-table inputs that determine a run's result. Jobs never read the system clock."""

    run_date: date
    mode: Mode = Mode.NORMAL
    source_group: int = WAITING_GROUP
    bill_classes: BillClasses = field(default_factory=lambda: STANDARD_CLASSES)
    variables: VariableNames = field(default_factory=VariableNames)
    #: Compute shares with exact arithmetic. If False, they match earlier ledgers to three decimals.
    exact_shares: bool = False

    def __post_init__(self) -> None:
        bill_types = [t for types in self.bill_classes.values() for t in set(types)]
        if not bill_types:
            raise ValueError("bill_classes names no bill type")
        if len(bill_types) != len(set(bill_types)):
            raise ValueError("a bill type in two classes would be booked twice")

    def to_json(self) -> str:
        return json.dumps(
            {**asdict(self), "run_date": self.run_date.isoformat()}, sort_keys=True
        )

    @classmethod
    def from_json(cls, text: str) -> RunSettings:
        values = json.loads(text)
        return cls(
            run_date=date.fromisoformat(values["run_date"]),
            mode=Mode(values["mode"]),
            source_group=values["source_group"],
            bill_classes={
                name: tuple(types) for name, types in values["bill_classes"].items()
            },
            variables=VariableNames.from_dict(values["variables"]),
            exact_shares=values["exact_shares"],
        )
