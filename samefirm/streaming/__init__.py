"""Tables updated incrementally from the contact export and change feed between quarterly runs."""
