"""Named jobs over a deployment folder, and the SQL that states some of their results."""
