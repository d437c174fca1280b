"""PySpark jobs for municipal property billing, water metering, payments and arrears."""
