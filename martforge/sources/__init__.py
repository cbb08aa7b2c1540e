"""Raw table schemas, schema-checked reads, landing, text export, versioned publishing
and corrections."""
