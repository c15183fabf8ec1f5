"""Input tables: declared schemas and validated readers."""

from ivrlake.sources.readers import read_input, read_inputs, validate_schema
from ivrlake.sources.schemas import INPUT_SCHEMAS, SCHOOL_SPECS, TableSpec

__all__ = ["INPUT_SCHEMAS", "SCHOOL_SPECS", "TableSpec", "read_input", "read_inputs", "validate_schema"]
