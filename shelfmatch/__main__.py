from shelfmatch.cli import main

main()
