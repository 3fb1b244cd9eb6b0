from starcensus.cli import main

main()
