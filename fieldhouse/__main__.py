from fieldhouse.cli import main

main()
