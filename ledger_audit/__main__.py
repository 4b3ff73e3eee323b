from ledger_audit.cli import main

main()
