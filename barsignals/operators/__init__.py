"""DataFrame operators: signals, sizing, backtest, portfolio ledgers, parameters and reports."""
