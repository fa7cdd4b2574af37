"""Landing-area selection, archive extraction, record parsing and staging loads."""
