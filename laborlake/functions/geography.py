"""County labels such as ``Alder County, AL``, area codes and state names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_SEPARATOR = ", "

# Postal codes and English names of the 50 US states and the District of Columbia.
US_STATES: Mapping[str, str] = {
    "AL": "Alabama",
    "AK": "Alaska",
    "AZ": "Arizona",
    "AR": "Arkansas",
    "CA": "California",
    "CO": "Colorado",
    "CT": "Connecticut",
    "DE": "Delaware",
    "DC": "District of Columbia",
    "FL": "Florida",
    "GA": "Georgia",
    "HI": "Hawaii",
    "ID": "Idaho",
    "IL": "Illinois",
    "IN": "Indiana",
    "IA": "Iowa",
    "KS": "Kansas",
    "KY": "Kentucky",
    "LA": "Louisiana",
    "ME": "Maine",
    "MD": "Maryland",
    "MA": "Massachusetts",
    "MI": "Michigan",
    "MN": "Minnesota",
    "MS": "Mississippi",
    "MO": "Missouri",
    "MT": "Montana",
    "NE": "Nebraska",
    "NV": "Nevada",
    "NH": "New Hampshire",
    "NJ": "New Jersey",
    "NM": "New Mexico",
    "NY": "New York",
    "NC": "North Carolina",
    "ND": "North Dakota",
    "OH": "Ohio",
    "OK": "Oklahoma",
    "OR": "Oregon",
    "PA": "Pennsylvania",
    "RI": "Rhode Island",
    "SC": "South Carolina",
    "SD": "South Dakota",
    "TN": "Tennessee",
    "TX": "Texas",
    "UT": "Utah",
    "VT": "Vermont",
    "VA": "Virginia",
    "WA": "Washington",
    "WV": "West Virginia",
    "WI": "Wisconsin",
    "WY": "Wyoming",
}


def _look_up(key: Column, mapping: Mapping[str, str]) -> Column:
    # A single string literal, which Spark constant-folds into a map, is much faster to send
    # than one literal per key and value.
    entries = "\n".join(f"{name}\t{value}" for name, value in mapping.items())
    return F.try_element_at(F.str_to_map(F.lit(entries), F.lit("\n"), F.lit("\t")), key)


def state_name(code: Column, names_by_code: Mapping[str, str] = US_STATES) -> Column:
    """Look up the state name by exact postal code. Unmatched codes such as ``PR`` or ``al`` return null."""
    return _look_up(code, names_by_code)


def state_code(name: Column) -> Column:
    """Look up the postal code by exact state name. Unmatched names return null."""
    return _look_up(name, {full_name: code for code, full_name in US_STATES.items()})


def label_county(label: Column) -> Column:
    """Return the first field of a label, without trimming whitespace."""
    return F.substring_index(label, LABEL_SEPARATOR, 1)


def label_state(label: Column) -> Column:
    """Return the second field of a label, or null if there is none. ``A, B, TX`` returns ``B``."""
    first_two_fields = F.substring_index(label, LABEL_SEPARATOR, 2)
    return F.when(
        label.contains(LABEL_SEPARATOR),
        F.substring_index(first_two_fields, LABEL_SEPARATOR, -1),
    )


def label_postal_code(label: Column) -> Column:
    """Like :func:`label_state`, but the District of Columbia, whose label has one piece, gives ``DC``."""
    return F.when(label == US_STATES["DC"], "DC").otherwise(label_state(label))


def label_suffix(label: Column) -> Column:
    """Return the text after the last separator, or null if there is no separator. ``A, B, TX`` returns ``TX``."""
    return F.when(
        label.contains(LABEL_SEPARATOR), F.substring_index(label, LABEL_SEPARATOR, -1)
    )


def label_prefix(label: Column) -> Column:
    """Return the text before the last separator, or the whole label if there is no separator."""
    suffix_length = F.coalesce(
        F.length(label_suffix(label)) + len(LABEL_SEPARATOR), F.lit(0)
    )
    return F.left(label, F.length(label) - suffix_length)


def strip_leading_dot(area: Column) -> Column:
    """Remove the single leading dot that population sheets use to indent area labels."""
    return F.when(area.startswith("."), F.substr(area, F.lit(2))).otherwise(area)


def fips_state(fips: Column | str = "fips") -> Column:
    """Extract the two-character state prefix from a county FIPS code."""
    return F.substring(fips, 1, 2)
