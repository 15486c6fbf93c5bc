"""Jobs that load CRM data into the warehouse tables and repair corrupt rows.

Each job atomically publishes a new table version in a target directory, with its row counts as
commit metadata. Jobs are idempotent: rerunning with the same input changes no stored value.
"""
