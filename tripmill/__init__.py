"""Trip, leg, stay and radio-cell analytics for mobile-network mobility data, built on PySpark."""
