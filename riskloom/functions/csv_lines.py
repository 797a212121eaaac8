"""SQL expressions for splitting CSV lines into fields and classifying malformed lines.

Spark's CSV reader silently repairs stray quotes and applies one header to all files. The loader needs to
report such lines and match columns per file, so lines are read as text and split here.
A line never contains a line feed, so that character is safe to use as a sentinel.
"""

from __future__ import annotations

# Matches a fully quoted field. Possessive quantifiers prevent a stack overflow on long fields.
_QUOTED_FIELD = r'"(?<![^,]")(?:[^"]++|"")*+"(?![^,])'


def count_fields(line: str) -> str:
    """Count the fields in a line, returning -1 if its quoting is invalid.

    Quoted fields are blanked and a sentinel is appended as the last field, so its position is the field count
    plus one. Any remaining stray quote truncates the line, so the sentinel is not found.
    """
    stripped = f"""if(contains({line}, '"'), regexp_replace({line}, r'{_QUOTED_FIELD}', ''), {line})"""
    return rf"""(find_in_set('\n', substring_index(concat({stripped}, ',\n'), '"', 1)) - 1)"""


def split_padded_fields(line: str) -> str:
    """Split a validly quoted line into unquoted values, padded with an empty string at each end (field n is at index n).

    Splitting on quotes yields alternating unquoted and quoted segments. Only commas in unquoted segments are
    delimiters, and the padding guarantees that an empty unquoted segment is an escaped (doubled) quote.
    """
    padded = f"concat(',', {line}, ',')"
    delimited = rf"""
        array_join(transform(split({padded}, '"'), (stretch, i) ->
            CASE WHEN i % 2 = 1 THEN stretch WHEN stretch = '' THEN '"' ELSE replace(stretch, ',', '\n') END), '')
    """
    return rf"""if(contains({line}, '"'), split({delimited}, '\n'), split({padded}, ','))"""


def is_well_formed(line: str, header: str, n_columns: str) -> str:
    """Check that a line is not the header and has valid quoting and the expected number of fields."""
    return f"({line} != {header} AND {count_fields(line)} = {n_columns})"


def malformed_reason(line: str, header: str, n_columns: str) -> str:
    """Return the rejection reason for a malformed line."""
    return f"""
        CASE WHEN {line} = {header} THEN 'repeated_header'
             WHEN {count_fields(line)} < 0 THEN 'bad_quoting'
             WHEN {count_fields(line)} < {n_columns} THEN 'too_few_fields'
             ELSE 'too_many_fields' END
    """
