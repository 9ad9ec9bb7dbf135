from siftmill.cli import main

main()
