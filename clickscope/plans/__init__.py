"""The shop's analyses, one function per report, each returning a lazy DataFrame."""
