"""DataFrame -> DataFrame operators. None of them collects fact rows to the driver."""
